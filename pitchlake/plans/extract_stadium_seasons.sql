SELECT stadium_id, season_year, capacity, turf_type, roof_type, dist_to_l, dist_to_lc, dist_to_c, dist_to_rc, dist_to_r
FROM (
  SELECT *, row_number() OVER (PARTITION BY stadium_id, season_year ORDER BY game_id, fetched_at) AS rn
  FROM (
    SELECT game_id, fetched_at,
      CAST(json_extract_string(v, '$.id') AS INTEGER) AS stadium_id,
      TRY_CAST(json_extract_string(v, '$.season') AS INTEGER) AS season_year,
      TRY_CAST(json_extract_string(v, '$.fieldInfo.capacity') AS INTEGER) AS capacity,
      json_extract_string(v, '$.fieldInfo.turfType') AS turf_type,
      json_extract_string(v, '$.fieldInfo.roofType') AS roof_type,
      TRY_CAST(json_extract_string(v, '$.fieldInfo.leftLine') AS INTEGER) AS dist_to_l,
      coalesce(TRY_CAST(json_extract_string(v, '$.fieldInfo.leftCenter') AS INTEGER),
        TRY_CAST(json_extract_string(v, '$.fieldInfo.left') AS INTEGER)) AS dist_to_lc,
      TRY_CAST(json_extract_string(v, '$.fieldInfo.center') AS INTEGER) AS dist_to_c,
      coalesce(TRY_CAST(json_extract_string(v, '$.fieldInfo.rightCenter') AS INTEGER),
        TRY_CAST(json_extract_string(v, '$.fieldInfo.right') AS INTEGER)) AS dist_to_rc,
      TRY_CAST(json_extract_string(v, '$.fieldInfo.rightLine') AS INTEGER) AS dist_to_r
    FROM venues
  ) AS x
  WHERE season_year IS NOT NULL
) AS s
WHERE rn = 1
