, appearances AS (
  SELECT batter_id, game_id, row_number() OVER (PARTITION BY batter_id ORDER BY game_date, game_id) AS n
  FROM (SELECT DISTINCT f.batter_id, f.game_id, g.game_date FROM fact AS f JOIN game AS g ON g.game_id = f.game_id) AS a
)
SELECT a.batter_id, a.game_id, f.zone, count(*) AS pitches,
  count(*) FILTER (WHERE e.value IN ('single', 'double', 'triple', 'home_run')) AS hits
FROM appearances AS a
JOIN appearances AS b ON b.batter_id = a.batter_id AND b.n BETWEEN a.n - 5 AND a.n - 1
JOIN fact AS f ON f.batter_id = b.batter_id AND f.game_id = b.game_id AND f.zone IS NOT NULL
LEFT JOIN dims AS e ON e.dimension = 'play_event' AND e.id = f.play_event_id
GROUP BY a.batter_id, a.game_id, f.zone
