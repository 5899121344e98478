, typed_only AS (SELECT * FROM fact WHERE pitch_type_id IS NOT NULL)
SELECT pitcher_id,
  row_number() OVER (PARTITION BY pitcher_id ORDER BY game_id, at_bat_number, pitch_number) AS seq,
  game_id, at_bat_number, pitch_number, pitch_type_id,
  row_number() OVER (PARTITION BY pitcher_id ORDER BY game_id, at_bat_number, pitch_number) - 1 AS prior_pitches,
  avg(release_speed) OVER (PARTITION BY pitcher_id ORDER BY game_id, at_bat_number, pitch_number
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_avg_speed,
  avg(release_speed) OVER (PARTITION BY pitcher_id, pitch_type_id ORDER BY game_id, at_bat_number, pitch_number
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_avg_same_type
FROM typed_only
