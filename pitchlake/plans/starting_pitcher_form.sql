, last_pitches AS (
  SELECT f.game_id, f.pitcher_id, e.value IN ('strikeout', 'strikeout_double_play') AS strikeout
  FROM (SELECT * FROM fact QUALIFY row_number() OVER (PARTITION BY game_id, at_bat_number ORDER BY pitch_number DESC) = 1) AS f
  LEFT JOIN dims AS e ON e.dimension = 'play_event' AND e.id = f.play_event_id
),
outings AS (
  SELECT f.pitcher_id, f.game_id, g.game_date, count(*) AS pitches, sum(release_speed) AS speed, count(release_speed) AS timed,
    (SELECT count(*) FROM last_pitches AS l WHERE l.game_id = f.game_id AND l.pitcher_id = f.pitcher_id) AS at_bats,
    (SELECT count(*) FROM last_pitches AS l WHERE l.game_id = f.game_id AND l.pitcher_id = f.pitcher_id AND l.strikeout) AS strikeouts
  FROM fact AS f JOIN game AS g ON g.game_id = f.game_id GROUP BY 1, 2, 3
),
starters AS (
  SELECT f.game_id, coalesce(f.inning_topbot = 1, false) AS home, f.pitcher_id, g.game_date FROM fact AS f JOIN game AS g ON g.game_id = f.game_id
  QUALIFY row_number() OVER (PARTITION BY f.game_id, coalesce(f.inning_topbot = 1, false) ORDER BY f.at_bat_number, f.pitch_number) = 1
),
earlier AS (
  SELECT s.game_id, s.home, s.game_date AS today, o.*,
    row_number() OVER (PARTITION BY s.game_id, s.home ORDER BY o.game_date DESC, o.game_id DESC) AS ago
  FROM starters AS s JOIN outings AS o ON o.pitcher_id = s.pitcher_id AND (o.game_date, o.game_id) < (s.game_date, s.game_id)
)
SELECT s.game_id, s.home, s.pitcher_id,
  CAST(coalesce(min(date_diff('day', e.game_date, e.today)) FILTER (ago = 1), 999) AS INTEGER) AS days_rest,
  CAST(coalesce(sum(e.pitches) FILTER (date_diff('day', e.game_date, e.today) <= 7), 0) AS BIGINT) AS pitches_7_days,
  CAST(coalesce(sum(e.at_bats) FILTER (ago <= 5), 0) AS BIGINT) AS at_bats,
  CAST(coalesce(sum(e.strikeouts) FILTER (ago <= 5), 0) AS BIGINT) AS strikeouts,
  sum(e.speed) FILTER (ago <= 5) / nullif(sum(e.timed) FILTER (ago <= 5), 0) AS avg_speed
FROM starters AS s LEFT JOIN earlier AS e ON e.game_id = s.game_id AND e.home = s.home GROUP BY 1, 2, 3
