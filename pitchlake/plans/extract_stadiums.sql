SELECT stadium_id, name, address, city, state, state_abbrev, postal_code, country, latitude, longitude,
  azimuth, elevation, tz_offset, tz, active
FROM (
  SELECT
    CAST(json_extract_string(v, '$.id') AS INTEGER) AS stadium_id,
    json_extract_string(v, '$.name') AS name,
    json_extract_string(v, '$.location.address1') AS address,
    json_extract_string(v, '$.location.city') AS city,
    json_extract_string(v, '$.location.state') AS state,
    json_extract_string(v, '$.location.stateAbbrev') AS state_abbrev,
    json_extract_string(v, '$.location.postalCode') AS postal_code,
    json_extract_string(v, '$.location.country') AS country,
    TRY_CAST(json_extract_string(v, '$.location.defaultCoordinates.latitude') AS DOUBLE) AS latitude,
    TRY_CAST(json_extract_string(v, '$.location.defaultCoordinates.longitude') AS DOUBLE) AS longitude,
    TRY_CAST(json_extract_string(v, '$.location.azimuthAngle') AS DOUBLE) AS azimuth,
    TRY_CAST(json_extract_string(v, '$.location.elevation') AS DOUBLE) AS elevation,
    TRY_CAST(json_extract_string(v, '$.timeZone.offset') AS INTEGER) AS tz_offset,
    json_extract_string(v, '$.timeZone.tz') AS tz,
    TRY_CAST(json_extract_string(v, '$.active') AS BOOLEAN) AS active,
    row_number() OVER (PARTITION BY json_extract_string(v, '$.id') ORDER BY game_id, fetched_at) AS rn
  FROM venues
) AS s
WHERE rn = 1
