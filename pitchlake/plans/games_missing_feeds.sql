, with_feed AS (SELECT DISTINCT game_pk FROM readable)
SELECT CAST(coalesce(g.game_id, f.game_pk) AS BIGINT) AS game_id,
  CASE WHEN f.game_pk IS NULL THEN 'no_feed' ELSE 'no_game' END AS side
FROM (SELECT game_id FROM game) AS g
FULL OUTER JOIN with_feed AS f ON f.game_pk = g.game_id
WHERE g.game_id IS NULL OR f.game_pk IS NULL
