, travel AS (
  SELECT r.game_id, r.team_id, r.days_break, r.tz_change, m.miles
  FROM {team_rest_travel} AS r JOIN {team_miles_travelled} AS m ON m.game_id = r.game_id AND m.team_id = r.team_id
),
starter AS (SELECT game_id, home, pitcher_id FROM {starting_pitcher_form})
SELECT g.game_id, g.game_date, g.home_team_id, g.away_team_id, r.home_runs, r.away_runs, hp.pitcher_id AS home_pitcher_id, ap.pitcher_id AS away_pitcher_id,
  h.days_break AS home_days_break, a.days_break AS away_days_break, h.tz_change AS home_tz_change, a.tz_change AS away_tz_change,
  h.miles AS home_miles, a.miles AS away_miles, t.temp, t.rhum, t.prcp, round(w.wind_out, 3) AS wind_out, o.home_odds, o.away_odds, o.total_close
FROM game AS g
LEFT JOIN result AS r ON r.game_id = g.game_id
LEFT JOIN starter AS hp ON hp.game_id = g.game_id AND hp.home
LEFT JOIN starter AS ap ON ap.game_id = g.game_id AND NOT ap.home
LEFT JOIN travel AS h ON h.game_id = g.game_id AND h.team_id = g.home_team_id
LEFT JOIN travel AS a ON a.game_id = g.game_id AND a.team_id = g.away_team_id
LEFT JOIN {game_time_weather} AS t ON t.game_id = g.game_id
LEFT JOIN {game_park_wind} AS w ON w.game_id = g.game_id
LEFT JOIN offer AS o ON o.game_id = g.game_id
