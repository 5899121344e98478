, cells AS (FROM raw_pitches UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*))))
SELECT column_name,
  count(*) FILTER (WHERE v IS NOT NULL AND v <> 'NaN') AS present,
  count(*) AS "rows",
  count(*) FILTER (WHERE v IS NOT NULL AND v <> 'NaN') = 0 AS all_missing
FROM cells GROUP BY column_name
