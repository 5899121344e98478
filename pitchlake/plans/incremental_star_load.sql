, batch AS (SELECT *, year(CAST(game_date AS DATE)) AS season FROM ok),
entries AS (
  SELECT 'new_pitches' AS gain, concat_ws('/', CAST(game_pk AS INTEGER), CAST(at_bat_number AS INTEGER), CAST(pitch_number AS INTEGER)) AS key, season FROM batch
  UNION ALL SELECT 'new_games', CAST(CAST(game_pk AS INTEGER) AS VARCHAR), season FROM batch
  UNION ALL SELECT 'new_pitchers', CAST(CAST(pitcher AS INTEGER) AS VARCHAR), season FROM batch
  UNION ALL SELECT 'new_batters', CAST(CAST(batter AS INTEGER) AS VARCHAR), season FROM batch
  UNION ALL SELECT 'new_teams', unnest([home_team, away_team]), season FROM batch
  UNION ALL SELECT 'new_codes', 'pitch_type ' || nullif(pitch_type, 'NaN'), season FROM batch
  UNION ALL SELECT 'new_codes', 'play_event ' || nullif(events, 'NaN'), season FROM batch
  UNION ALL SELECT 'new_codes', 'play_description ' || nullif(description, 'NaN'), season FROM batch
  UNION ALL SELECT 'new_codes', 'game_type ' || nullif(game_type, 'NaN'), season FROM batch
),
firsts AS (SELECT gain, key, min(season) AS season FROM entries WHERE key IS NOT NULL GROUP BY gain, key)
SELECT CAST(s.season AS INTEGER) AS season,
  count(*) FILTER (WHERE f.gain = 'new_pitches') AS new_pitches,
  count(*) FILTER (WHERE f.gain = 'new_games') AS new_games,
  count(*) FILTER (WHERE f.gain = 'new_pitchers') AS new_pitchers,
  count(*) FILTER (WHERE f.gain = 'new_batters') AS new_batters,
  count(*) FILTER (WHERE f.gain = 'new_teams') AS new_teams,
  count(*) FILTER (WHERE f.gain = 'new_codes') AS new_codes
FROM (SELECT DISTINCT season FROM batch) AS s LEFT JOIN firsts AS f ON f.season = s.season
GROUP BY s.season
