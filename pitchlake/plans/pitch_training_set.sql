, numbered AS (
  SELECT *,
    lag(pitch_type_id) OVER at_bat AS previous_id, lag(pitch_outcome_type) OVER at_bat AS previous_outcome
  FROM fact WINDOW at_bat AS (PARTITION BY game_id, at_bat_number ORDER BY pitch_number)
)
SELECT f.game_id, f.at_bat_number, f.pitch_number, g.game_date, f.pitcher_id, f.batter_id, f.balls, f.strikes, f.outs_when_up, f.stand, p.throws,
  concat(CASE WHEN on_1b IS NULL THEN '0' ELSE '1' END, CASE WHEN on_2b IS NULL THEN '0' ELSE '1' END, CASE WHEN on_3b IS NULL THEN '0' ELSE '1' END) AS bases,
  CASE WHEN inning_topbot = 1 THEN home_score - away_score ELSE away_score - home_score END AS lead,
  before.value AS previous_type, f.previous_outcome,
  (SELECT count(*) FROM fact AS e WHERE e.game_id = f.game_id AND e.pitcher_id = f.pitcher_id
    AND (e.at_bat_number < f.at_bat_number OR e.at_bat_number = f.at_bat_number AND e.pitch_number < f.pitch_number)) AS pitcher_pitches,
  (SELECT count(DISTINCT e.at_bat_number) FROM fact AS e WHERE e.game_id = f.game_id AND e.pitcher_id = f.pitcher_id
    AND e.batter_id = f.batter_id AND e.at_bat_number < f.at_bat_number) AS times_faced,
  thrown.value AS pitch_type, f.pitch_outcome_type
FROM numbered AS f
JOIN dims AS thrown ON thrown.dimension = 'pitch_type' AND thrown.id = f.pitch_type_id
LEFT JOIN dims AS before ON before.dimension = 'pitch_type' AND before.id = f.previous_id
LEFT JOIN game AS g ON g.game_id = f.game_id
LEFT JOIN pitcher_dim AS p ON p.pitcher_id = f.pitcher_id
