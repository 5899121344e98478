, parks AS (
  SELECT CAST(json_extract_string(v, '$.id') AS INTEGER) AS venue_id,
    arg_min(struct_pack(azimuth := CASE WHEN json_type(v, '$.location.azimuthAngle') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
      THEN CAST(json_extract_string(v, '$.location.azimuthAngle') AS DOUBLE) END), game_id).azimuth AS azimuth
  FROM venues GROUP BY 1
)
SELECT g.game_id, p.venue_id, p.azimuth,
  -g.wspd * cos(radians(g.wdir - p.azimuth)) AS wind_out,
  -g.wspd * sin(radians(g.wdir - p.azimuth)) AS wind_across
FROM game_time AS g
LEFT JOIN venues AS v ON v.game_id = g.game_id
LEFT JOIN parks AS p ON p.venue_id = CAST(json_extract_string(v.v, '$.id') AS INTEGER)
