SELECT pitcher_id,
  row_number() OVER (PARTITION BY pitcher_id ORDER BY game_id, at_bat_number, pitch_number) AS seq,
  game_id, at_bat_number, pitch_number, pitch_type_id
FROM fact WHERE pitch_type_id IS NOT NULL
