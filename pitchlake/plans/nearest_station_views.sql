, distances AS (
  SELECT s.abbrev, w.station_id,
    2 * 6371.0 * asin(sqrt(least(1.0,
      pow(sin((radians(w.latitude) - radians(s.lat)) / 2), 2)
      + cos(radians(s.lat)) * cos(radians(w.latitude)) * pow(sin((radians(w.longitude) - radians(s.long)) / 2), 2)
    ))) AS distance_km
  FROM stadium_sites AS s CROSS JOIN weather_stations AS w
),
candidates AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY abbrev ORDER BY distance_km, station_id) AS rnk FROM distances
  ) AS r WHERE rnk <= 10
),
best AS (
  SELECT abbrev, arg_min(station_id, rnk) AS station_id, arg_min(distance_km, rnk) AS distance_km
  FROM candidates
  WHERE station_id IN (
    SELECT station_id FROM weather_stations WHERE hourly_start < DATE '2008-01-01' AND hourly_end > DATE '2024-01-01'
  )
  GROUP BY abbrev
),
team_station AS (
  SELECT t.team_id, b.station_id, b.distance_km
  FROM team_codes AS t
  JOIN (SELECT DISTINCT abbrev FROM stadium_sites) AS s ON s.abbrev = t.abbrev
  LEFT JOIN best AS b ON b.abbrev = t.abbrev
),
morning AS (
  SELECT station_id, day, obs_time,
    CASE WHEN isnan(temp) THEN NULL ELSE temp END AS temp,
    CASE WHEN isnan(dwpt) THEN NULL ELSE dwpt END AS dwpt,
    CASE WHEN isnan(rhum) THEN NULL ELSE rhum END AS rhum,
    CASE WHEN isnan(prcp) THEN NULL ELSE prcp END AS prcp,
    CASE WHEN isnan(snow) THEN NULL ELSE snow END AS snow,
    CASE WHEN isnan(wdir) THEN NULL ELSE wdir END AS wdir,
    CASE WHEN isnan(wspd) THEN NULL ELSE wspd END AS wspd,
    CASE WHEN isnan(wpgt) THEN NULL ELSE wpgt END AS wpgt,
    CASE WHEN isnan(pres) THEN NULL ELSE pres END AS pres,
    CASE WHEN isnan(tsun) THEN NULL ELSE tsun END AS tsun,
    CASE WHEN isnan(coco) THEN NULL ELSE coco END AS coco
  FROM (
    SELECT *, CAST(obs_time AS DATE) AS day,
      row_number() OVER (PARTITION BY station_id, CAST(obs_time AS DATE) ORDER BY obs_time) AS rn
    FROM station_hours
    WHERE obs_time <= CAST(CAST(obs_time AS DATE) AS TIMESTAMP) + INTERVAL 12 HOUR
  ) AS h WHERE rn = 1
)
