, team_rows AS (
  SELECT g.game_id, g.game_date, unnest([g.home_team_id, g.away_team_id]) AS team_id, g.home_team_id AS park, p.lat, p.long
  FROM game AS g LEFT JOIN {stadium_locations} AS p ON p.team_id = g.home_team_id
),
moves AS (
  SELECT *, lag(park) OVER w AS from_park, radians(lag(lat) OVER w) AS lat1, radians(lag(long) OVER w) AS long1, radians(lat) AS lat2, radians(long) AS long2
  FROM team_rows WINDOW w AS (PARTITION BY team_id ORDER BY game_date, game_id)
)
SELECT game_id, team_id, game_date,
  CASE WHEN from_park = park AND lat IS NOT NULL AND long IS NOT NULL THEN 0
    ELSE 2 * 6371 / 1.609344 * asin(sqrt(sin((lat2 - lat1) / 2) ** 2 + cos(lat1) * cos(lat2) * sin((long2 - long1) / 2) ** 2)) END AS miles
FROM moves
