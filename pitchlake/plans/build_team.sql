SELECT t.team_id, t.abbrev,
  CAST(coalesce(CASE z.zone WHEN 'Pacific' THEN 0 WHEN 'Mountain' THEN 1 WHEN 'Central' THEN 2
    WHEN 'Eastern' THEN 3 END, 0) AS INTEGER) AS time_zone
FROM team_codes AS t LEFT JOIN team_zones AS z ON z.abbrev = t.abbrev
