SELECT coalesce(a.abbrev, b.abbrev) AS abbrev, CASE WHEN b.abbrev IS NULL THEN 'team_only' ELSE 'site_only' END AS side
FROM (SELECT abbrev FROM team_codes) AS a
FULL OUTER JOIN (SELECT DISTINCT abbrev FROM stadium_sites) AS b ON a.abbrev = b.abbrev
WHERE a.abbrev IS NULL OR b.abbrev IS NULL
