, priced AS (
  SELECT year(g.game_date) AS season, r.home_runs, r.away_runs, o.total_close,
    CASE WHEN o.home_odds < 0 THEN -o.home_odds / (100 - o.home_odds) ELSE 100 / (100 + o.home_odds) END AS home,
    CASE WHEN o.away_odds < 0 THEN -o.away_odds / (100 - o.away_odds) ELSE 100 / (100 + o.away_odds) END AS away
  FROM game AS g JOIN result AS r ON r.game_id = g.game_id JOIN offer AS o ON o.game_id = g.game_id
  WHERE r.home_runs <> r.away_runs AND o.home_odds IS NOT NULL AND o.away_odds IS NOT NULL
)
SELECT CAST(season AS INTEGER) AS season, count(*) AS games, count(*) FILTER (home_runs > away_runs) AS home_wins, sum(home / (home + away)) AS expected_home_wins,
  avg((home / (home + away) - CASE WHEN home_runs > away_runs THEN 1 ELSE 0 END) ** 2) AS brier,
  count(*) FILTER (home_runs + away_runs > total_close) AS overs, count(*) FILTER (home_runs + away_runs < total_close) AS unders,
  count(*) FILTER (home_runs + away_runs = total_close) AS pushes
FROM priced GROUP BY 1
