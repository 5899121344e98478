SELECT pid AS pitcher_id, count(DISTINCT h) AS hands, count(DISTINCT n) AS names
FROM (
  SELECT CAST(round(TRY_CAST(pitcher AS DECIMAL(38, 9))) AS INTEGER) AS pid,
    nullif(p_throws, 'NaN') AS h, nullif(player_name, 'NaN') AS n
  FROM ok
) AS p
GROUP BY pid HAVING count(DISTINCT h) > 1 OR count(DISTINCT n) > 1
