, cells AS (
  SELECT 'pitch_type' AS column_name, "pitch_type" AS value FROM raw_pitches
  UNION ALL
  SELECT 'game_type' AS column_name, "game_type" AS value FROM raw_pitches
  UNION ALL
  SELECT 'p_throws' AS column_name, "p_throws" AS value FROM raw_pitches
  UNION ALL
  SELECT 'stand' AS column_name, "stand" AS value FROM raw_pitches
  UNION ALL
  SELECT 'type' AS column_name, "type" AS value FROM raw_pitches
  UNION ALL
  SELECT 'bb_type' AS column_name, "bb_type" AS value FROM raw_pitches
  UNION ALL
  SELECT 'inning_topbot' AS column_name, "inning_topbot" AS value FROM raw_pitches
  UNION ALL
  SELECT 'if_fielding_alignment' AS column_name, "if_fielding_alignment" AS value FROM raw_pitches
  UNION ALL
  SELECT 'of_fielding_alignment' AS column_name, "of_fielding_alignment" AS value FROM raw_pitches
  UNION ALL
  SELECT 'events' AS column_name, "events" AS value FROM raw_pitches
  UNION ALL
  SELECT 'description' AS column_name, "description" AS value FROM raw_pitches
  UNION ALL
  SELECT 'home_team' AS column_name, "home_team" AS value FROM raw_pitches
  UNION ALL
  SELECT 'away_team' AS column_name, "away_team" AS value FROM raw_pitches
)
SELECT column_name, value, count(*) AS "rows" FROM cells GROUP BY column_name, value
