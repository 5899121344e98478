, pick AS (
  SELECT CAST(round(TRY_CAST(pitcher AS DECIMAL(38, 9))) AS INTEGER) AS pid, count(*) AS n
  FROM ok GROUP BY 1 ORDER BY n DESC, pid LIMIT 1
)
SELECT row_number() OVER (ORDER BY game_id, at_bat_number, pitch_number) AS seq,
  game_id, at_bat_number, pitch_number, pitch_type_id, release_speed, play_event_id
FROM fact
WHERE pitcher_id = (SELECT pid FROM pick) AND pitch_type_id IS NOT NULL
