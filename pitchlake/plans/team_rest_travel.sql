, team_zone AS (
  SELECT t.team_id, coalesce(CASE z.zone WHEN 'Pacific' THEN 0 WHEN 'Mountain' THEN 1 WHEN 'Central' THEN 2
    WHEN 'Eastern' THEN 3 END, 0) AS tz
  FROM team_codes AS t LEFT JOIN team_zones AS z ON z.abbrev = t.abbrev
),
team_rows AS (
  SELECT g.game_id, g.game_date, g.home_team_id AS team_id, z.tz FROM game AS g JOIN team_zone AS z ON z.team_id = g.home_team_id
  UNION ALL
  SELECT g.game_id, g.game_date, g.away_team_id AS team_id, z.tz FROM game AS g JOIN team_zone AS z ON z.team_id = g.home_team_id
)
SELECT game_id, game_date, team_id,
  CAST(coalesce(date_diff('day', lag(game_date) OVER w, game_date), 999) AS INTEGER) AS days_break,
  CAST(coalesce(tz - lag(tz) OVER w, 999) AS INTEGER) AS tz_change
FROM team_rows
WINDOW w AS (PARTITION BY team_id ORDER BY game_date, game_id)
