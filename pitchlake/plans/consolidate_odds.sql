SELECT row_number() OVER (ORDER BY file_name, line_no) - 1 AS row_id,
  home_team_odds AS home_odds, away_team_odds AS away_odds, total_at_close AS total_close, game_date
FROM by_name
