, offered AS (
  SELECT *, CAST(coalesce(
    CASE WHEN regexp_full_match(game_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(game_date, '%Y-%m-%d') END,
    try_strptime(game_date, '%m/%d/%Y')) AS DATE) AS day
  FROM by_name
),
matches AS (
  SELECT DISTINCT o.file_name, o.line_no, g.game_id
  FROM offered AS o
  JOIN odds_team_codes AS hc ON hc.team_name = o.home_team
  JOIN odds_team_codes AS ac ON ac.team_name = o.away_team
  JOIN team_codes AS home ON home.abbrev = hc.abbrev
  JOIN team_codes AS away ON away.abbrev = ac.abbrev
  JOIN game AS g ON g.game_date = o.day AND g.home_team_id = home.team_id AND g.away_team_id = away.team_id
)
SELECT o.file_name, o.line_no, m.game_id,
  TRY_CAST(o.home_team_odds AS INTEGER) AS home_odds,
  TRY_CAST(o.away_team_odds AS INTEGER) AS away_odds,
  TRY_CAST(o.total_at_close AS DOUBLE) AS total_close
FROM offered AS o
LEFT JOIN matches AS m ON m.file_name = o.file_name AND m.line_no = o.line_no
