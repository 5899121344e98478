SELECT game_id, game_date, home_team_id,
  CAST(coalesce(date_diff('day', lag(game_date) OVER w, game_date), 999) AS INTEGER) AS days_since_home
FROM game
WINDOW w AS (PARTITION BY home_team_id ORDER BY game_date, game_id)
