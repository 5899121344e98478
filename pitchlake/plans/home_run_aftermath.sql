, at_bat AS (
  SELECT f.*, e.value AS outcome, count(*) OVER ab AS pitches, row_number() OVER (ab ORDER BY f.pitch_number DESC) AS from_last
  FROM fact AS f LEFT JOIN (SELECT id, value FROM dims WHERE dimension = 'play_event') AS e ON e.id = f.play_event_id
  WINDOW ab AS (PARTITION BY f.game_id, f.at_bat_number)
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY game_id, inning, inning_topbot ORDER BY at_bat_number) AS place FROM at_bat WHERE from_last = 1
)
SELECT h.game_id, h.at_bat_number, CAST(n.place - h.place AS INTEGER) AS position,
  (h.on_1b IS NOT NULL)::INTEGER + (h.on_2b IS NOT NULL)::INTEGER + (h.on_3b IS NOT NULL)::INTEGER AS runners,
  n.batter_id, n.outcome, n.pitches, n.pitcher_id IS DISTINCT FROM h.pitcher_id AS pitcher_changed
FROM placed AS h JOIN placed AS n ON n.game_id = h.game_id AND n.inning = h.inning AND n.inning_topbot = h.inning_topbot
  AND n.place - h.place BETWEEN 1 AND 2
WHERE h.outcome = 'home_run'
