SELECT t.team_id, s.lat, s.long FROM team_codes AS t JOIN stadium_sites AS s ON s.abbrev = t.abbrev
