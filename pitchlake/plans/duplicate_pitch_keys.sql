SELECT game_pk, at_bat_number, pitch_number, count(*) AS copies, count(DISTINCT r) AS distinct_rows
FROM (SELECT game_pk, at_bat_number, pitch_number, raw_pitches AS r FROM raw_pitches) AS k
GROUP BY game_pk, at_bat_number, pitch_number HAVING count(*) >= 2
