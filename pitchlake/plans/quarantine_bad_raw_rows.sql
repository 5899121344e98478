SELECT game_pk, at_bat_number, pitch_number, reason FROM staged WHERE reason IS NOT NULL
