, counted AS (
  SELECT d.value AS outcome, count(*) AS pitches
  FROM fact AS f JOIN dims AS d ON d.dimension = 'play_event' AND d.id = f.play_event_id
  GROUP BY d.value
)
SELECT CAST(row_number() OVER (ORDER BY pitches DESC, outcome) AS INTEGER) AS rank, outcome, pitches FROM counted
