SELECT g.game_id, ts.station_id, m.obs_time, m.temp, m.dwpt, m.rhum, m.prcp, m.snow, m.wdir, m.wspd, m.wpgt,
  m.pres, m.tsun, m.coco
FROM game AS g
LEFT JOIN team_station AS ts ON ts.team_id = g.home_team_id
LEFT JOIN morning AS m ON m.station_id = ts.station_id AND m.day = g.game_date
