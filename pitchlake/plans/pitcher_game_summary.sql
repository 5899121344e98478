SELECT pitcher_id, game_id, count(*) AS pitches, count(pitch_type_id) AS typed_pitches,
  avg(release_speed) AS mean_release_speed, max(release_speed) AS max_release_speed
FROM fact GROUP BY pitcher_id, game_id
