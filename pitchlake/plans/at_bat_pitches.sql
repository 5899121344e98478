, pick AS (
  SELECT game_id, at_bat_number FROM (SELECT DISTINCT game_id, at_bat_number, pitch_number FROM typed) AS p
  GROUP BY game_id, at_bat_number ORDER BY count(*) DESC, game_id, at_bat_number LIMIT 1
)
SELECT f.game_id, f.at_bat_number, f.pitch_number, f.pitcher_id, f.batter_id, f.balls, f.strikes,
  f.pitch_type_id, f.release_speed, f.play_description_id, f.play_event_id
FROM fact AS f JOIN pick AS p ON p.game_id = f.game_id AND p.at_bat_number = f.at_bat_number
