, distances AS (
  SELECT s.abbrev, w.station_id,
    2 * 6371.0 * asin(sqrt(least(1.0,
      pow(sin((radians(w.latitude) - radians(s.lat)) / 2), 2)
      + cos(radians(s.lat)) * cos(radians(w.latitude)) * pow(sin((radians(w.longitude) - radians(s.long)) / 2), 2)
    ))) AS distance_km
  FROM stadium_sites AS s CROSS JOIN weather_stations AS w
)
SELECT abbrev, CAST(rnk AS INTEGER) AS rank, station_id, distance_km FROM (
  SELECT *, row_number() OVER (PARTITION BY abbrev ORDER BY distance_km, station_id) AS rnk FROM distances
) AS r WHERE rnk <= 10
