, whole AS (SELECT game_pk AS g, at_bat_number AS a, pitch_number AS p, * EXCLUDE (game_pk, at_bat_number, pitch_number) FROM raw_pitches),
repeated AS (
  SELECT *, dense_rank() OVER (ORDER BY g, a, p) AS pitch FROM whole
  QUALIFY count(*) OVER (PARTITION BY g, a, p) >= 2
),
filled AS (SELECT pitch, coalesce(COLUMNS(* EXCLUDE (pitch, g, a, p)), 'NaN') FROM repeated),
long AS (UNPIVOT filled ON COLUMNS(* EXCLUDE (pitch)) INTO NAME column_name VALUE value),
per_pitch AS (
  SELECT pitch, column_name, count(DISTINCT nullif(value, 'NaN')) AS spellings, count(nullif(value, 'NaN')) AS held, count(*) AS copies
  FROM long GROUP BY ALL
),
names AS (
  SELECT column_name FROM (DESCRIBE raw_pitches) WHERE column_name NOT IN ('game_pk', 'at_bat_number', 'pitch_number')
)
SELECT n.column_name, count(*) FILTER (spellings >= 2) AS revised, count(*) FILTER (held > 0 AND held < copies) AS partly_missing
FROM names AS n LEFT JOIN per_pitch AS p ON p.column_name = n.column_name GROUP BY 1
