SELECT game_id, at_bat_number, pitch_number, pitcher_id, batter_id, inning_topbot, if_fielding_alignment,
  of_fielding_alignment, stand, pitch_type_id, pitch_outcome_type, play_event_id, play_description_id,
  bb_type, release_speed
FROM fact
