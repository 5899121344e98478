"""Schedule features from the game table: rest days, time-zone travel, home-game gaps.

Games are a dimension-sized table (one row per game, thousands per season),
so a window per team sorts at most one team's schedule in a task. There is
deliberately no reset between seasons: a team's first game of a season
measures the gap from its last game of the previous one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.functions.geo import haversine_km
from pitchlake.operators.relational import materialize
from pitchlake.operators.windows import change_since_previous, days_since_previous
from pitchlake.sources.keyed_table import KeyedTable

FIRST_GAME = 999
KM_PER_MILE = 1.609344


def team_game_rows(game: DataFrame) -> DataFrame:
    """One row per team per game (home and away), from a single scan of the games."""
    return game.select(
        "game_id", "game_date", "home_team_id",
        F.explode(F.array("home_team_id", "away_team_id")).alias("team_id"),
    )


def team_rest_travel(game: DataFrame, team: DataFrame) -> DataFrame:
    """Two rows per game with days of rest and time zones crossed, 999 on a team's first game.

    Both teams of a game take the home team's zone (the park's zone), so
    tz_change is positive when a team travels east.
    """
    zones = team.select(F.col("team_id").alias("home_team_id"), "time_zone")
    rows = team_game_rows(game).join(zones, "home_team_id", "left")
    rows = days_since_previous(rows, ["team_id"], "game_date", ["game_id"], "days_break", FIRST_GAME)
    rows = change_since_previous(rows, ["team_id"], ["game_date", "game_id"], "time_zone", "tz_change", FIRST_GAME)
    return rows.select("game_id", "game_date", "team_id", "days_break", "tz_change")


REST_TRAVEL_SCHEMA = "game_id int, game_date date, team_id int, days_break int, tz_change int"


def add_late_games(stored: KeyedTable, known: DataFrame, late: DataFrame, team: DataFrame) -> DataFrame:
    """Bring stored rest and travel features up to date with games that arrived late, and return what changed.

    `stored` holds `team_rest_travel` of the games known so far, split by team. Only teams with a late game are worked
    out again, and only their changed rows and new ones are stored. Returns them with the values stored before (NULL for
    late games). Late games that are stored already change nothing.
    """
    teams = team_game_rows(late).select("team_id").distinct()
    games = known.unionByName(late.join(known, "game_id", "left_anti"))
    theirs = team_game_rows(games).join(teams, "team_id", "left_semi").select("game_id").distinct()
    fresh = team_rest_travel(games.join(theirs, "game_id", "left_semi"), team).join(teams, "team_id", "left_semi")
    before = stored.read().select("game_id", "team_id", F.struct("days_break", "tz_change").alias("old"))
    compared = fresh.join(before, ["game_id", "team_id"], "left")
    changed = materialize(compared.where(~F.col("old").eqNullSafe(F.struct("days_break", "tz_change"))))
    stored.put(changed)
    return changed.select("game_id", "team_id", F.col("old").isNull().alias("late"), "days_break", "tz_change",
                          F.col("old.days_break").alias("old_days_break"), F.col("old.tz_change").alias("old_tz_change"))


def team_miles_travelled(game: DataFrame, parks: DataFrame) -> DataFrame:
    """Two rows per game with the miles each team travelled from the park of its previous game.

    `parks` has team_id, lat and long. Miles are 0 when the park is the same one,
    and NULL for a team's first game and when either park has no location.
    """
    located = parks.select(F.col("team_id").alias("home_team_id"), "lat", "long")
    rows = team_game_rows(game).join(located, "home_team_id", "left")
    schedule = Window.partitionBy("team_id").orderBy("game_date", "game_id")
    before = {c: F.lag(c).over(schedule) for c in ("home_team_id", "lat", "long")}
    rows = rows.withColumns({f"_{c}": column for c, column in before.items()})
    apart = haversine_km(F.col("_lat"), F.col("_long"), F.col("lat"), F.col("long")) / KM_PER_MILE
    stayed = (F.col("_home_team_id") == F.col("home_team_id")) & F.col("lat").isNotNull() & F.col("long").isNotNull()
    return rows.select("game_id", "team_id", "game_date", F.when(stayed, F.lit(0.0)).otherwise(apart).alias("miles"))


def home_game_gaps(game: DataFrame) -> DataFrame:
    """Days since the home team's previous home game, 999 for its first."""
    out = days_since_previous(game, ["home_team_id"], "game_date", ["game_id"], "days_since_home", FIRST_GAME)
    return out.select("game_id", "game_date", "home_team_id", "days_since_home")


def home_team_game_log(game: DataFrame, team: DataFrame, abbrev: str) -> DataFrame:
    """One team's home games in (date, game id) order with the gap to the previous one (NULL first)."""
    ids = team.where(F.col("abbrev") == abbrev).select(F.col("team_id").alias("home_team_id"))
    games = game.join(ids, "home_team_id", "left_semi")
    w = Window.partitionBy("home_team_id").orderBy("game_date", "game_id")
    return games.select(
        F.row_number().over(w).cast("int").alias("seq"),
        "game_id",
        "game_date",
        F.datediff(F.col("game_date"), F.lag("game_date").over(w)).cast("int").alias("gap"),
    )


def doubleheaders(game: DataFrame) -> DataFrame:
    """(team, date) pairs with two or more games, the games and the smallest game id."""
    return (
        team_game_rows(game)
        .groupBy("team_id", "game_date")
        .agg(F.count(F.lit(1)).alias("games"), F.min("game_id").alias("first_game_id"))
        .where(F.col("games") >= 2)
    )


def games_per_season(game_typed: DataFrame, game_type_dictionary: DataFrame, code: str = "R") -> DataFrame:
    """Games of one game type (by its code, default regular season) per calendar year."""
    type_id = game_type_dictionary.where(F.col("value") == code).select(F.min("id")).scalar()
    return (
        game_typed.where(F.col("game_type_id") == type_id)
        .groupBy(F.year("game_date").cast("int").alias("season"))
        .agg(F.count(F.lit(1)).alias("games"))
    )
