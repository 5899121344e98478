SELECT CAST(game_id AS BIGINT) AS game_id, k AS field, json_extract_string(gd, '$.weather."' || k || '"') AS value
FROM (SELECT game_id, gd, unnest(json_keys(gd, '$.weather')) AS k FROM docs WHERE json_type(gd, '$.weather') = 'OBJECT') AS w
