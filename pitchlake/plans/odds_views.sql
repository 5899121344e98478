, csv_lines AS (SELECT file_name, line_no, line FROM odds_lines WHERE file_name LIKE '%.csv'),
split AS (
  SELECT file_name, line_no, line,
    list_transform(
      regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
      lambda x: nullif(
        CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
          THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END, '')
    ) AS fields
  FROM csv_lines
),
headers AS (SELECT file_name, fields AS header FROM split WHERE line_no = 1),
data_lines AS (SELECT file_name, line_no, fields FROM split WHERE line_no > 1 AND trim(line) <> ''),
by_name AS (
  SELECT d.file_name, d.line_no,
    d.fields[coalesce(list_position(h.header, 'Game Date'), 0)] AS game_date,
    d.fields[coalesce(list_position(h.header, 'Home Team'), 0)] AS home_team,
    d.fields[coalesce(list_position(h.header, 'Away Team'), 0)] AS away_team,
    d.fields[coalesce(list_position(h.header, 'Home Team Odds'), 0)] AS home_team_odds,
    d.fields[coalesce(list_position(h.header, 'Away Team Odds'), 0)] AS away_team_odds,
    d.fields[coalesce(list_position(h.header, 'Total at Close'), 0)] AS total_at_close,
    d.fields[coalesce(list_position(h.header, 'Open Total'), 0)] AS open_total,
    d.fields[coalesce(list_position(h.header, 'Home Starter'), 0)] AS home_starter,
    d.fields[coalesce(list_position(h.header, 'Away Starter'), 0)] AS away_starter
  FROM data_lines AS d JOIN headers AS h ON h.file_name = d.file_name
)
