"""Declared schemas, column specs and code tables of the pitch warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

# The 82 text columns of the staging table, in stored order.
RAW_COLUMNS = (
    "pitch_type game_date release_speed release_pos_x player_name batter pitcher events "
    "description spin_dir spin_rate_deprecated break_angle_deprecated break_length_deprecated "
    "zone des game_type stand p_throws home_team away_team type hit_location bb_type balls "
    "strikes pfx_x pfx_z plate_x plate_z on_3b on_2b on_1b outs_when_up inning inning_topbot "
    "hc_x hc_y tfs_deprecated tfs_zulu_deprecated umpire vx0 vy0 vz0 ax ay az sz_top sz_bot "
    "hit_distance_sc launch_speed launch_angle effective_speed release_spin_rate "
    "release_extension game_pk fielder_2_1 fielder_3 fielder_4 fielder_5 fielder_6 fielder_7 "
    "fielder_8 fielder_9 release_pos_y estimated_ba_using_speedangle "
    "estimated_woba_using_speedangle woba_value woba_denom babip_value iso_value "
    "launch_speed_angle at_bat_number pitch_number home_score away_score post_away_score "
    "post_home_score if_fielding_alignment of_fielding_alignment spin_axis delta_home_win_exp "
    "delta_run_exp"
).split()

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS])

# Natural key of a staged pitch.
RAW_KEY = ("game_pk", "at_bat_number", "pitch_number")
FACT_KEY = ("game_id", "at_bat_number", "pitch_number")

# Required integer columns, in the order a quarantine reason names the first bad one.
REQUIRED_INT_COLUMNS = (
    "game_pk", "at_bat_number", "pitch_number", "pitcher", "batter", "outs_when_up",
    "home_score", "away_score", "inning", "balls", "strikes", "post_away_score",
)

# Category codes used when encoding staging text into integers.
INNING_TOPBOT_CODES = {"Top": 1, "Bot": 0}
IF_FIELDING_ALIGNMENT_CODES = {"Standard": 0, "Strategic": 1, "Infield shade": 2, "Infield shift": 3}
OF_FIELDING_ALIGNMENT_CODES = {
    "Standard": 0, "Strategic": 1, "4th outfielder": 2, "Extreme outfield shift": 3,
}
STAND_CODES = {"R": 0, "L": 1}
PITCH_OUTCOME_CODES = {"B": 0, "S": 1, "X": 2}
# popup shares code 2 with line_drive, as the warehouse has always stored it.
BB_TYPE_CODES = {"fly_ball": 0, "ground_ball": 1, "line_drive": 2, "popup": 2}
TIME_ZONE_CODES = {"Pacific": 0, "Mountain": 1, "Central": 2, "Eastern": 3}
# Player hands from game feeds; anything else is 2.
PLAYER_BATS_CODES = {"R": 0, "L": 1}
PLAYER_THROWS_CODES = {"Right": 0, "Left": 1}

# Code dictionaries: dimension name and the staging column it is built from.
CODE_DIMENSIONS = (
    ("pitch_type", "pitch_type"),
    ("play_event", "events"),
    ("play_description", "description"),
    ("game_type", "game_type"),
)

# The stored pitch fact: (output column, staging column, rule). Rules are
# "int" (number rounded half away from zero), "double", "code" (encoded with
# the table in ENCODINGS) and "dict" (id from a code dictionary).
FACT_SPEC = (
    ("game_id", "game_pk", "int"),
    ("at_bat_number", "at_bat_number", "int"),
    ("pitch_number", "pitch_number", "int"),
    ("pitcher_id", "pitcher", "int"),
    ("batter_id", "batter", "int"),
    ("inning_topbot", "inning_topbot", "code"),
    ("if_fielding_alignment", "if_fielding_alignment", "code"),
    ("of_fielding_alignment", "of_fielding_alignment", "code"),
    ("stand", "stand", "code"),
    ("pitch_type_id", "pitch_type", "dict"),
    ("pitch_outcome_type", "type", "code"),
    ("play_event_id", "events", "dict"),
    ("play_description_id", "description", "dict"),
    ("bb_type", "bb_type", "code"),
    ("release_speed", "release_speed", "double"),
    ("outs_when_up", "outs_when_up", "int"),
    ("home_score", "home_score", "int"),
    ("away_score", "away_score", "int"),
    ("inning", "inning", "int"),
    ("balls", "balls", "int"),
    ("strikes", "strikes", "int"),
    ("post_away_score", "post_away_score", "int"),
    ("on_1b", "on_1b", "int"),
    ("on_2b", "on_2b", "int"),
    ("on_3b", "on_3b", "int"),
    ("zone", "zone", "int"),
    ("hit_location", "hit_location", "int"),
    ("fielder_2_1", "fielder_2_1", "int"),
    ("fielder_3", "fielder_3", "int"),
    ("fielder_4", "fielder_4", "int"),
    ("fielder_5", "fielder_5", "int"),
    ("fielder_6", "fielder_6", "int"),
    ("fielder_7", "fielder_7", "int"),
    ("fielder_8", "fielder_8", "int"),
    ("fielder_9", "fielder_9", "int"),
    ("release_pos_x", "release_pos_x", "double"),
    ("release_pos_y", "release_pos_y", "double"),
    ("pfx_x", "pfx_x", "double"),
    ("pfx_z", "pfx_z", "double"),
    ("plate_x", "plate_x", "double"),
    ("plate_z", "plate_z", "double"),
    ("hc_x", "hc_x", "double"),
    ("hc_y", "hc_y", "double"),
    ("vx0", "vx0", "double"),
    ("vy0", "vy0", "double"),
    ("vz0", "vz0", "double"),
    ("ax", "ax", "double"),
    ("ay", "ay", "double"),
    ("az", "az", "double"),
    ("sz_top", "sz_top", "double"),
    ("sz_bot", "sz_bot", "double"),
    ("hit_distance_sc", "hit_distance_sc", "double"),
    ("launch_speed", "launch_speed", "double"),
    ("launch_angle", "launch_angle", "double"),
    ("effective_speed", "effective_speed", "double"),
    ("release_spin_rate", "release_spin_rate", "double"),
    ("release_extension", "release_extension", "double"),
    ("spin_axis", "spin_axis", "double"),
    ("estimated_ba_using_speedangle", "estimated_ba_using_speedangle", "double"),
    ("estimated_woba_using_speedangle", "estimated_woba_using_speedangle", "double"),
    ("woba_value", "woba_value", "double"),
    ("woba_denom", "woba_denom", "double"),
    ("babip_value", "babip_value", "double"),
    ("iso_value", "iso_value", "double"),
    ("launch_speed_angle", "launch_speed_angle", "double"),
    ("post_home_score", "post_home_score", "double"),
    ("delta_home_win_exp", "delta_home_win_exp", "double"),
    ("delta_run_exp", "delta_run_exp", "double"),
)

ENCODINGS = {
    "inning_topbot": INNING_TOPBOT_CODES,
    "if_fielding_alignment": IF_FIELDING_ALIGNMENT_CODES,
    "of_fielding_alignment": OF_FIELDING_ALIGNMENT_CODES,
    "stand": STAND_CODES,
    "pitch_outcome_type": PITCH_OUTCOME_CODES,
    "bb_type": BB_TYPE_CODES,
}

# Fact column -> code dictionary it references.
FACT_DICTIONARIES = {
    "pitch_type_id": "pitch_type",
    "play_event_id": "play_event",
    "play_description_id": "play_description",
}

FACT_COLUMNS = tuple(name for name, _, _ in FACT_SPEC)
# The columns a pitch-fact report shows; the stored fact keeps all of FACT_COLUMNS.
FACT_REPORT_COLUMNS = FACT_COLUMNS[:15]

# Required (NOT NULL) columns of the fact and the game table.
FACT_REQUIRED = (
    "game_id", "at_bat_number", "pitch_number", "pitcher_id", "batter_id", "inning_topbot",
    "outs_when_up", "home_score", "away_score", "inning", "balls", "strikes",
)
GAME_REQUIRED = ("game_date", "home_team_id", "away_team_id")

# Hourly weather measures of a station reading.
WEATHER_MEASURES = ("temp", "dwpt", "rhum", "prcp", "snow", "wdir", "wspd", "wpgt", "pres", "tsun", "coco")

PLAYER_COLUMNS = (
    "player_id", "name", "birth_date", "height", "weight", "birth_country", "birth_city",
    "position", "debut_date", "last_played_date", "active", "bats", "throws", "sz_top", "sz_bot",
)
STADIUM_COLUMNS = (
    "stadium_id", "name", "address", "city", "state", "state_abbrev", "postal_code", "country",
    "latitude", "longitude", "azimuth", "elevation", "tz_offset", "tz", "active",
)
STADIUM_SEASON_COLUMNS = (
    "stadium_id", "season_year", "capacity", "turf_type", "roof_type", "dist_to_l",
    "dist_to_lc", "dist_to_c", "dist_to_rc", "dist_to_r",
)
