SELECT player_id, count(*) AS listings, count(DISTINCT player_name) AS names, bool_or(player_name IS NULL) AS has_null
FROM player_names GROUP BY player_id HAVING count(*) >= 2
