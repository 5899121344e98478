SELECT count(DISTINCT {'g': game_id, 'a': at_bat_number}) AS at_bats FROM fact
