SELECT CAST(year(game_date) AS INTEGER) AS season, count(*) AS games
FROM game
WHERE game_type_id = (SELECT min(id) FROM dims WHERE dimension = 'game_type' AND value = 'R')
GROUP BY 1
