"""Players over time: how many are active, and what each game means to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Standard error of a distinct count from these sketches is about 0.8 percent.
SKETCH_SIZE_LOG2 = 14


def player_games(fact: DataFrame) -> DataFrame:
    """(game_id, player_id) of everyone who pitched or batted; repeats are left in."""
    return fact.select("game_id", F.explode(F.array("pitcher_id", "batter_id")).alias("player_id")).where(F.col("player_id").isNotNull())


def players_per_month(fact: DataFrame, game: DataFrame) -> DataFrame:
    """A mergeable sketch of the players seen in each month with a game.

    Sketches are built where the pitches are read, so only one per month and task is shuffled.
    """
    months = game.select("game_id", F.trunc("game_date", "month").alias("month"))
    seen = player_games(fact).join(months, "game_id").groupBy("month").agg(F.hll_sketch_agg("player_id", SKETCH_SIZE_LOG2).alias("players"))
    return months.select("month").distinct().join(seen, "month", "left")


def active_players(sketches: DataFrame, months: int = 12) -> DataFrame:
    """For every month from the first to the last: about how many players the `months` months up to it saw.

    Reads stored sketches only, never pitches.
    """
    last = sketches.select(F.max("month")).scalar()
    spans = sketches.where(F.col("players").isNotNull()).select(
        F.explode(F.sequence("month", F.add_months("month", months - 1), F.expr("interval 1 month"))).alias("month"), "players")
    merged = spans.groupBy("month").agg(F.hll_sketch_estimate(F.hll_union_agg("players")).cast("double").alias("players"))
    calendar = sketches.agg(F.min("month").alias("first"), F.max("month").alias("last")).where(F.col("first").isNotNull()).select(
        F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    return calendar.join(merged.where(F.col("month") <= last), "month", "left").select("month", F.coalesce("players", F.lit(0.0)).alias("players"))


def player_game_context(fact: DataFrame, game: DataFrame, players: DataFrame, venues: DataFrame, stadiums: DataFrame) -> DataFrame:
    """Each player's age, birthday and whether the game is in the town of birth, for every game played.

    `venues` has the venue of each game with a feed. Players and venues that
    aren't known keep their rows, with NULLs.
    """
    town = lambda c: F.lower(F.trim(c))
    towns = venues.join(stadiums.select(F.col("stadium_id").alias("venue_id"), "city", "country"), "venue_id").select("game_id", "city", "country")
    born = players.select("player_id", "birth_date", "birth_city", "birth_country")
    rows = player_games(fact).distinct().join(game.select("game_id", "game_date"), "game_id", "left")
    rows = rows.join(born, "player_id", "left").join(towns, "game_id", "left")
    day = {c: F.struct(F.month(c), F.day(c)) for c in ("game_date", "birth_date")}
    dated = F.col("birth_date").isNotNull() & F.col("game_date").isNotNull()
    age = F.year("game_date") - F.year("birth_date") - F.when(day["game_date"] < day["birth_date"], 1).otherwise(0)
    places = ["city", "country", "birth_city", "birth_country"]
    complete = ~F.greatest(*[F.col(c).isNull() for c in places])
    at_home = (town("city") == town("birth_city")) & (town("country") == town("birth_country"))
    return rows.select("player_id", "game_id", "game_date", F.when(dated, age).cast("int").alias("age"),
                       F.when(dated, day["game_date"] == day["birth_date"]).alias("birthday"), F.when(complete, at_home).alias("in_birth_town"))
