, keyed AS (
  SELECT CASE WHEN regexp_full_match(game_pk, '-?[0-9]+') THEN CAST(game_pk AS INTEGER) END AS game_id,
    reason IS NULL AS ok, TRY_CAST(at_bat_number AS INTEGER) AS a, TRY_CAST(pitch_number AS INTEGER) AS p
  FROM staged
)
SELECT game_id, count(*) AS staged, count(*) FILTER (WHERE NOT ok) AS quarantined,
  count(*) FILTER (WHERE ok) - count(DISTINCT (a, p)) FILTER (WHERE ok) AS repeats,
  count(DISTINCT (a, p)) FILTER (WHERE ok) AS loaded
FROM keyed GROUP BY game_id
