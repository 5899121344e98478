, team_games AS (
  SELECT game_id, game_date, home_team_id AS team_id FROM game
  UNION ALL SELECT game_id, game_date, away_team_id FROM game
)
SELECT team_id, game_date, count(*) AS games, min(game_id) AS first_game_id
FROM team_games GROUP BY team_id, game_date HAVING count(*) >= 2
