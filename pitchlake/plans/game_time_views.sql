, at_start AS (
  SELECT g.game_id, s.start_time, t.station_id, g.home_team_id
  FROM game AS g
  LEFT JOIN (SELECT game_pk, min(start_time) AS start_time FROM game_starts GROUP BY game_pk) AS s ON s.game_pk = g.game_id
  LEFT JOIN team_station AS t ON t.team_id = g.home_team_id
),
game_time AS (
  SELECT game_id, start_time, station_id, obs_time,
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
    SELECT a.game_id, a.start_time, a.station_id, h.* EXCLUDE (station_id),
      row_number() OVER (PARTITION BY a.game_id ORDER BY h.obs_time) AS rn
    FROM at_start AS a
    LEFT JOIN station_hours AS h ON h.station_id = a.station_id
      AND h.obs_time >= a.start_time AND h.obs_time <= a.start_time + INTERVAL 12 HOUR
  ) AS r WHERE rn = 1
)
