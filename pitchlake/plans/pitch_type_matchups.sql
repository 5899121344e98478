, thrown AS (
  SELECT f.*, t.value AS pitch_type, coalesce(e.value = 'home_run', false) AS home_run
  FROM fact AS f
  JOIN dims AS t ON t.dimension = 'pitch_type' AND t.id = f.pitch_type_id
  LEFT JOIN dims AS e ON e.dimension = 'play_event' AND e.id = f.play_event_id
)
SELECT m.pitcher_id, m.batter_id, p.pitch_type,
  p.n / (SELECT count(*) FROM thrown AS a WHERE a.pitcher_id = m.pitcher_id) AS pitcher_share,
  coalesce(b.n, 0) AS batter_pitches, coalesce(b.home_runs, 0) AS batter_home_runs
FROM (SELECT DISTINCT pitcher_id, batter_id FROM thrown) AS m
JOIN (SELECT pitcher_id, pitch_type, count(*) AS n FROM thrown GROUP BY ALL) AS p ON p.pitcher_id = m.pitcher_id
LEFT JOIN (
  SELECT batter_id, pitch_type, count(*) AS n, count(*) FILTER (WHERE home_run) AS home_runs FROM thrown GROUP BY ALL
) AS b ON b.batter_id = m.batter_id AND b.pitch_type = p.pitch_type
