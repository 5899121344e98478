, played AS (SELECT pitcher_id AS player_id, game_id FROM fact UNION SELECT batter_id, game_id FROM fact)
SELECT r.player_id, r.game_id, g.game_date,
  CAST(year(g.game_date) - year(p.birth_date) - CASE WHEN strftime(g.game_date, '%m%d') < strftime(p.birth_date, '%m%d') THEN 1 ELSE 0 END AS INTEGER) AS age,
  strftime(g.game_date, '%m%d') = strftime(p.birth_date, '%m%d') AS birthday,
  CASE WHEN s.city IS NOT NULL AND s.country IS NOT NULL AND p.birth_city IS NOT NULL AND p.birth_country IS NOT NULL
    THEN lower(trim(s.city)) = lower(trim(p.birth_city)) AND lower(trim(s.country)) = lower(trim(p.birth_country)) END AS in_birth_town
FROM played AS r
LEFT JOIN game AS g ON g.game_id = r.game_id
LEFT JOIN {extract_players} AS p ON p.player_id = r.player_id
LEFT JOIN {parse_game_feeds} AS d ON d.game_id = r.game_id
LEFT JOIN {extract_stadiums} AS s ON s.stadium_id = d.venue_id
WHERE r.player_id IS NOT NULL
