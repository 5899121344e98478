SELECT player_id, name, birth_date, height, weight, birth_country, birth_city, position, debut_date,
  last_played_date, active, bats, throws, sz_top, sz_bot
FROM (
  SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY game_id, fetched_at) AS rn
  FROM players WHERE player_id IS NOT NULL AND height IS NOT NULL
) AS p
WHERE rn = 1
