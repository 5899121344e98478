SELECT g.game_id, coalesce(f.n > 0 AND f.untyped = 0, false) AS is_valid
FROM game AS g
LEFT JOIN (
  SELECT game_id, count(*) AS n, count(*) FILTER (WHERE pitch_type_id IS NULL) AS untyped FROM fact GROUP BY game_id
) AS f ON f.game_id = g.game_id
