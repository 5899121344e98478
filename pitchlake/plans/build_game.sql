SELECT game_id, game_date, home_team_id, away_team_id FROM game
