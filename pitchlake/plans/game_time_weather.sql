SELECT * FROM game_time
