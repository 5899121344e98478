SELECT game_id, at_bat_number, pitch_number, pitcher_id FROM fact
WHERE pitch_type_id IS NOT NULL AND pitcher_id IN (SELECT pitcher_id FROM pitcher_dim WHERE name IS NULL)
