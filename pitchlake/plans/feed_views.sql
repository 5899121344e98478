, readable AS (
  SELECT game_pk, fetched_at, json_extract(body, '$.gameData') AS gd
  FROM game_feeds
  WHERE json_valid(body)
    AND json_type(body, '$.gameData') = 'OBJECT'
    AND json_type(body, '$.gamePk') IN ('BIGINT', 'UBIGINT')
    AND CAST(json_extract_string(body, '$.gamePk') AS BIGINT) = game_pk
),
docs AS (
  SELECT game_pk AS game_id, fetched_at, gd FROM (
    SELECT *, row_number() OVER (PARTITION BY game_pk ORDER BY fetched_at) AS rn FROM readable
  ) AS r
  WHERE rn = 1 AND game_pk IN (SELECT game_id FROM game)
),
sightings AS (
  SELECT game_id, fetched_at, json_extract(gd, '$.players."' || k || '"') AS p
  FROM (SELECT game_id, fetched_at, gd, unnest(json_keys(gd, '$.players')) AS k FROM docs
        WHERE json_type(gd, '$.players') = 'OBJECT') AS u
),
players AS (
  SELECT game_id, fetched_at,
    CASE WHEN json_type(p, '$.id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(p, '$.id') AS INTEGER) END AS player_id,
    json_extract_string(p, '$.nameFirstLast') AS name,
    TRY_CAST(try_strptime(json_extract_string(p, '$.birthDate'), '%Y-%m-%d') AS DATE) AS birth_date,
    CASE WHEN regexp_full_match(json_extract_string(p, '$.height'), '([0-9]+)\\?'' ([0-9]+)"')
      THEN CAST(regexp_extract(json_extract_string(p, '$.height'), '^([0-9]+)', 1) AS INTEGER) * 12
        + CAST(regexp_extract(json_extract_string(p, '$.height'), ' ([0-9]+)"$', 1) AS INTEGER) END AS height,
    CASE WHEN json_type(p, '$.weight') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(p, '$.weight') AS INTEGER) END AS weight,
    json_extract_string(p, '$.birthCountry') AS birth_country,
    json_extract_string(p, '$.birthCity') AS birth_city,
    CASE WHEN regexp_full_match(json_extract_string(p, '$.primaryPosition.code'), '[0-9]+')
      THEN TRY_CAST(json_extract_string(p, '$.primaryPosition.code') AS INTEGER) END AS position,
    TRY_CAST(try_strptime(json_extract_string(p, '$.debutDate'), '%Y-%m-%d') AS DATE) AS debut_date,
    TRY_CAST(try_strptime(json_extract_string(p, '$.lastPlayedDate'), '%Y-%m-%d') AS DATE) AS last_played_date,
    CASE WHEN json_type(p, '$.active') = 'BOOLEAN' THEN CAST(json_extract_string(p, '$.active') AS BOOLEAN) END AS active,
    CAST(CASE json_extract_string(p, '$.batSide.code') WHEN 'R' THEN 0 WHEN 'L' THEN 1 ELSE 2 END AS INTEGER) AS bats,
    CAST(CASE json_extract_string(p, '$.pitchHand.description') WHEN 'Right' THEN 0 WHEN 'Left' THEN 1 ELSE 2 END AS INTEGER) AS throws,
    CASE WHEN json_type(p, '$.strikeZoneTop') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(p, '$.strikeZoneTop') AS DOUBLE) END AS sz_top,
    CASE WHEN json_type(p, '$.strikeZoneBottom') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(p, '$.strikeZoneBottom') AS DOUBLE) END AS sz_bot
  FROM sightings
),
venues AS (
  SELECT game_id, fetched_at, json_extract(gd, '$.venue') AS v FROM docs
  WHERE json_type(gd, '$.venue') = 'OBJECT' AND json_type(gd, '$.venue.id') IN ('BIGINT', 'UBIGINT')
)
