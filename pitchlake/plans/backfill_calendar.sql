, calendar AS (
  SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2008-03-25', DATE '2023-11-25', INTERVAL 1 DAY) AS t(d)
)
SELECT c.day, CAST(coalesce(n.n, 0) AS BIGINT) AS "rows"
FROM calendar AS c
LEFT JOIN (SELECT game_date, count(*) AS n FROM raw_pitches GROUP BY game_date) AS n
  ON n.game_date = strftime(c.day, '%Y-%m-%d')
