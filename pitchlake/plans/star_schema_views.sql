-- Shared definitions of the star schema over the staging table, for DuckDB.
-- Each reference query appends its own SELECT (and CTEs) to this WITH list.
WITH
staged AS (
  SELECT *,
    CASE
      WHEN NOT coalesce(regexp_full_match(game_pk, '-?[0-9]+'), false) THEN 'game_pk'
      WHEN NOT coalesce(regexp_full_match(at_bat_number, '-?[0-9]+'), false) THEN 'at_bat_number'
      WHEN NOT coalesce(regexp_full_match(pitch_number, '-?[0-9]+'), false) THEN 'pitch_number'
      WHEN NOT coalesce(regexp_full_match(pitcher, '-?[0-9]+'), false) THEN 'pitcher'
      WHEN NOT coalesce(regexp_full_match(batter, '-?[0-9]+'), false) THEN 'batter'
      WHEN NOT coalesce(regexp_full_match(outs_when_up, '-?[0-9]+'), false) THEN 'outs_when_up'
      WHEN NOT coalesce(regexp_full_match(home_score, '-?[0-9]+'), false) THEN 'home_score'
      WHEN NOT coalesce(regexp_full_match(away_score, '-?[0-9]+'), false) THEN 'away_score'
      WHEN NOT coalesce(regexp_full_match(inning, '-?[0-9]+'), false) THEN 'inning'
      WHEN NOT coalesce(regexp_full_match(balls, '-?[0-9]+'), false) THEN 'balls'
      WHEN NOT coalesce(regexp_full_match(strikes, '-?[0-9]+'), false) THEN 'strikes'
      WHEN NOT coalesce(regexp_full_match(post_away_score, '-?[0-9]+'), false) THEN 'post_away_score'
      WHEN NOT coalesce(regexp_full_match(game_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
        OR try_strptime(game_date, '%Y-%m-%d') IS NULL THEN 'game_date'
      WHEN inning_topbot IS NULL OR inning_topbot NOT IN ('Top', 'Bot') THEN 'inning_topbot'
    END AS reason
  FROM raw_pitches
),
ok AS (SELECT * FROM staged WHERE reason IS NULL),
dims AS (
  SELECT dimension, CAST(row_number() OVER (PARTITION BY dimension ORDER BY value) AS INTEGER) AS id, value
  FROM (
    SELECT DISTINCT dimension, value FROM (
      SELECT 'pitch_type' AS dimension, pitch_type AS value FROM raw_pitches
      UNION ALL SELECT 'play_event', events FROM raw_pitches
      UNION ALL SELECT 'play_description', description FROM raw_pitches
      UNION ALL SELECT 'game_type', game_type FROM raw_pitches
    ) AS u
    WHERE value IS NOT NULL AND value <> 'NaN'
  ) AS d
),
typed AS (
  SELECT
    CAST(round(TRY_CAST(nullif(game_pk, 'NaN') AS DECIMAL(38, 9))) AS INTEGER) AS game_id,
    CAST(round(TRY_CAST(nullif(at_bat_number, 'NaN') AS DECIMAL(38, 9))) AS INTEGER) AS at_bat_number,
    CAST(round(TRY_CAST(nullif(pitch_number, 'NaN') AS DECIMAL(38, 9))) AS INTEGER) AS pitch_number,
    CAST(round(TRY_CAST(nullif(pitcher, 'NaN') AS DECIMAL(38, 9))) AS INTEGER) AS pitcher_id,
    CAST(round(TRY_CAST(nullif(batter, 'NaN') AS DECIMAL(38, 9))) AS INTEGER) AS batter_id,
    CAST(CASE inning_topbot WHEN 'Top' THEN 1 WHEN 'Bot' THEN 0 END AS INTEGER) AS inning_topbot,
    CAST(CASE if_fielding_alignment WHEN 'Standard' THEN 0 WHEN 'Strategic' THEN 1
      WHEN 'Infield shade' THEN 2 WHEN 'Infield shift' THEN 3 END AS INTEGER) AS if_fielding_alignment,
    CAST(CASE of_fielding_alignment WHEN 'Standard' THEN 0 WHEN 'Strategic' THEN 1
      WHEN '4th outfielder' THEN 2 WHEN 'Extreme outfield shift' THEN 3 END AS INTEGER) AS of_fielding_alignment,
    CAST(CASE stand WHEN 'R' THEN 0 WHEN 'L' THEN 1 END AS INTEGER) AS stand,
    pitch_type AS pitch_type_text,
    CAST(CASE "type" WHEN 'B' THEN 0 WHEN 'S' THEN 1 WHEN 'X' THEN 2 END AS INTEGER) AS pitch_outcome_type,
    events AS events_text,
    description AS description_text,
    CAST(CASE bb_type WHEN 'fly_ball' THEN 0 WHEN 'ground_ball' THEN 1
      WHEN 'line_drive' THEN 2 WHEN 'popup' THEN 2 END AS INTEGER) AS bb_type,
    TRY_CAST(nullif(release_speed, 'NaN') AS DOUBLE) AS release_speed,
    CAST(round(TRY_CAST(nullif(inning, 'NaN') AS DECIMAL(38, 9))) AS INTEGER) AS inning,
    CAST(round(TRY_CAST(nullif(outs_when_up, 'NaN') AS DECIMAL(38, 9))) AS INTEGER) AS outs_when_up,
    CAST(round(TRY_CAST(nullif(home_score, 'NaN') AS DECIMAL(38, 9))) AS INTEGER) AS home_score,
    CAST(round(TRY_CAST(nullif(away_score, 'NaN') AS DECIMAL(38, 9))) AS INTEGER) AS away_score,
    CAST(round(TRY_CAST(nullif(post_home_score, 'NaN') AS DECIMAL(38, 9))) AS INTEGER) AS post_home_score,
    CAST(round(TRY_CAST(nullif(post_away_score, 'NaN') AS DECIMAL(38, 9))) AS INTEGER) AS post_away_score,
    CAST(round(TRY_CAST(nullif(on_1b, 'NaN') AS DECIMAL(38, 9))) AS INTEGER) AS on_1b,
    CAST(round(TRY_CAST(nullif(on_2b, 'NaN') AS DECIMAL(38, 9))) AS INTEGER) AS on_2b,
    CAST(round(TRY_CAST(nullif(on_3b, 'NaN') AS DECIMAL(38, 9))) AS INTEGER) AS on_3b,
    CAST(round(TRY_CAST(nullif(balls, 'NaN') AS DECIMAL(38, 9))) AS INTEGER) AS balls,
    CAST(round(TRY_CAST(nullif(strikes, 'NaN') AS DECIMAL(38, 9))) AS INTEGER) AS strikes,
    CAST(round(TRY_CAST(nullif(fielder_2_1, 'NaN') AS DECIMAL(38, 9))) AS INTEGER) AS fielder_2_1,
    CAST(round(TRY_CAST(nullif(zone, 'NaN') AS DECIMAL(38, 9))) AS INTEGER) AS zone,
    TRY_CAST(nullif(release_spin_rate, 'NaN') AS DOUBLE) AS release_spin_rate,
    TRY_CAST(nullif(spin_axis, 'NaN') AS DOUBLE) AS spin_axis,
    TRY_CAST(nullif(release_extension, 'NaN') AS DOUBLE) AS release_extension
  FROM ok
),
fact AS (
  SELECT t.game_id, t.at_bat_number, t.pitch_number, t.pitcher_id, t.batter_id, t.inning_topbot,
    t.if_fielding_alignment, t.of_fielding_alignment, t.stand, pt.id AS pitch_type_id,
    t.pitch_outcome_type, pe.id AS play_event_id, pd.id AS play_description_id, t.bb_type,
    t.release_speed, t.balls, t.strikes, t.fielder_2_1, t.zone, t.inning, t.on_1b, t.on_2b, t.on_3b,
    t.outs_when_up, t.home_score, t.away_score, t.post_home_score, t.post_away_score
  FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id, at_bat_number, pitch_number) AS copy_no FROM typed
  ) AS t
  LEFT JOIN (SELECT id, value FROM dims WHERE dimension = 'pitch_type') AS pt ON pt.value = t.pitch_type_text
  LEFT JOIN (SELECT id, value FROM dims WHERE dimension = 'play_event') AS pe ON pe.value = t.events_text
  LEFT JOIN (SELECT id, value FROM dims WHERE dimension = 'play_description') AS pd ON pd.value = t.description_text
  WHERE t.copy_no = 1
),
team_codes AS (
  SELECT CAST(row_number() OVER (ORDER BY abbrev) AS INTEGER) AS team_id, abbrev
  FROM (SELECT home_team AS abbrev FROM raw_pitches UNION SELECT away_team FROM raw_pitches) AS c
  WHERE abbrev IS NOT NULL
),
game_first AS (
  SELECT game_id, game_date, home_team, away_team, game_type FROM (
    SELECT
      CAST(round(TRY_CAST(game_pk AS DECIMAL(38, 9))) AS INTEGER) AS game_id,
      CAST(strptime(game_date, '%Y-%m-%d') AS DATE) AS game_date,
      home_team, away_team, nullif(game_type, 'NaN') AS game_type,
      row_number() OVER (
        PARTITION BY CAST(round(TRY_CAST(game_pk AS DECIMAL(38, 9))) AS INTEGER)
        ORDER BY CAST(at_bat_number AS BIGINT), CAST(pitch_number AS BIGINT)
      ) AS rn
    FROM ok
  ) AS g
  WHERE rn = 1
),
game AS (
  SELECT g.game_id, g.game_date, h.team_id AS home_team_id, a.team_id AS away_team_id,
    gt.id AS game_type_id
  FROM game_first AS g
  JOIN team_codes AS h ON h.abbrev = g.home_team
  JOIN team_codes AS a ON a.abbrev = g.away_team
  LEFT JOIN (SELECT id, value FROM dims WHERE dimension = 'game_type') AS gt ON gt.value = g.game_type
),
pitcher_dim AS (
  SELECT pitcher_id, name, throws FROM (
    SELECT
      CAST(round(TRY_CAST(pitcher AS DECIMAL(38, 9))) AS INTEGER) AS pitcher_id,
      nullif(player_name, 'NaN') AS name,
      CAST(CASE WHEN p_throws = 'R' THEN 0 ELSE 1 END AS INTEGER) AS throws,
      row_number() OVER (
        PARTITION BY CAST(round(TRY_CAST(pitcher AS DECIMAL(38, 9))) AS INTEGER)
        ORDER BY CAST(game_pk AS BIGINT), CAST(at_bat_number AS BIGINT), CAST(pitch_number AS BIGINT)
      ) AS rn
    FROM ok
  ) AS p
  WHERE rn = 1
)
