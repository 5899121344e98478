, result AS (
  SELECT game_id, greatest(max(home_score), max(post_home_score)) AS home_runs, greatest(max(away_score), max(post_away_score)) AS away_runs
  FROM fact GROUP BY game_id
),
offer AS (
  SELECT * FROM {game_odds} WHERE game_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY file_name, line_no) = 1
)
