, pick AS (
  SELECT t.team_id FROM game AS g JOIN team_codes AS t ON t.team_id = g.home_team_id
  GROUP BY t.team_id, t.abbrev ORDER BY count(*) DESC, t.abbrev LIMIT 1
)
SELECT CAST(row_number() OVER w AS INTEGER) AS seq, game_id, game_date,
  CAST(date_diff('day', lag(game_date) OVER w, game_date) AS INTEGER) AS gap
FROM game
WHERE home_team_id = (SELECT team_id FROM pick)
WINDOW w AS (ORDER BY game_date, game_id)
