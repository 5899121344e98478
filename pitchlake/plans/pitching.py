"""What is known about pitches and pitchers before they are thrown: training rows, starters' form and pitch mixes.

Everything about a pitch is found within its game, whose few hundred pitches
meet in one task. A pitcher's history is made of outings, one row per game, so
no window runs over all pitches of a pitcher.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.operators.relational import materialize
from pitchlake.operators.windows import mean_or_null
from pitchlake.plans.features import FIRST_GAME
from pitchlake.plans.warehouse import pair_order
from pitchlake.schemas import FACT_KEY

BASES = ("on_1b", "on_2b", "on_3b")
STRIKEOUTS = ("strikeout", "strikeout_double_play")
# A pitcher's form is taken from this many outings before the current one.
FORM_OUTINGS = 5
TIRING_DAYS = 7


def home_side_pitches() -> Column:
    """Whether the home side pitches: the away side bats first in every inning."""
    return F.coalesce(F.col("inning_topbot") == 1, F.lit(False))


def pitch_training_set(fact: DataFrame, game: DataFrame, pitcher: DataFrame, pitch_type: DataFrame) -> DataFrame:
    """Every typed pitch with its situation and history, and the type and outcome to predict.

    `pitch_type` is the dictionary (id, value). Untyped pitches are no rows of
    their own but count in the history of others.
    """
    needed = ["pitcher_id", "batter_id", "balls", "strikes", "outs_when_up", "stand", "inning_topbot", "home_score", "away_score"]
    # One shuffle by game serves all three windows.
    rows = fact.select(*FACT_KEY, *needed, *BASES, "pitch_type_id", "pitch_outcome_type").repartition("game_id")
    at_bat = Window.partitionBy("game_id", "at_bat_number").orderBy("pitch_number")
    outing = Window.partitionBy("game_id", "pitcher_id").orderBy("at_bat_number", "pitch_number")
    duel = Window.partitionBy("game_id", "pitcher_id", "batter_id").orderBy("at_bat_number")
    lead = F.col("home_score") - F.col("away_score")
    known = rows.select(
        "*",
        F.lag("pitch_type_id").over(at_bat).alias("_previous_id"),
        F.lag("pitch_outcome_type").over(at_bat).alias("previous_outcome"),
        (F.row_number().over(outing) - 1).cast("long").alias("pitcher_pitches"),
        (F.dense_rank().over(duel) - 1).cast("long").alias("times_faced"),
        F.concat(*[F.when(F.col(b).isNotNull(), "1").otherwise("0") for b in BASES]).alias("bases"),
        F.when(home_side_pitches(), lead).otherwise(-lead).alias("lead"),
    ).where(F.col("pitch_type_id").isNotNull())
    named = known.join(pitch_type.select(F.col("id").alias("pitch_type_id"), F.col("value").alias("pitch_type")), "pitch_type_id")
    named = named.join(pitch_type.select(F.col("id").alias("_previous_id"), F.col("value").alias("previous_type")), "_previous_id", "left")
    named = named.join(game.select("game_id", "game_date"), "game_id", "left").join(pitcher.select("pitcher_id", "throws"), "pitcher_id", "left")
    return named.select(
        *FACT_KEY, "game_date", "pitcher_id", "batter_id", "balls", "strikes", "outs_when_up", "stand", "throws", "bases", "lead",
        "previous_type", "previous_outcome", "pitcher_pitches", "times_faced", "pitch_type", "pitch_outcome_type",
    )


def pitcher_stints(fact: DataFrame, play_event: DataFrame) -> DataFrame:
    """One row per at-bat and pitcher in it: pitches, speeds, first pitch number, and whether the at-bat ended with this pitcher."""
    stints = fact.groupBy("game_id", "at_bat_number", "inning_topbot", "pitcher_id").agg(
        F.count("*").alias("pitches"), F.sum("release_speed").alias("speed"), F.count("release_speed").alias("timed"),
        F.max("pitch_number").alias("last"), F.min("pitch_number").alias("pitch_number"), F.max_by("play_event_id", "pitch_number").alias("play_event_id"),
    )
    ended = F.col("last") == F.max("last").over(Window.partitionBy("game_id", "at_bat_number"))
    strikeouts = play_event.where(F.col("value").isin(*STRIKEOUTS)).select(F.col("id").alias("play_event_id"), F.lit(True).alias("_strikeout"))
    return stints.withColumn("ended", ended).join(strikeouts, "play_event_id", "left").select(
        "game_id", "at_bat_number", "pitch_number", "inning_topbot", "pitcher_id", "pitches", "speed", "timed", "ended",
        (F.col("ended") & F.col("_strikeout").isNotNull()).alias("strikeout"))


def starting_pitchers(pitches: DataFrame) -> DataFrame:
    """(game_id, home, pitcher_id) of who threw each side's first pitch; stints serve as well as pitches."""
    place = pair_order(F.col("at_bat_number"), F.col("pitch_number"))
    return pitches.groupBy("game_id", home_side_pitches().alias("home")).agg(F.min_by("pitcher_id", place).alias("pitcher_id"))


def starting_pitcher_form(fact: DataFrame, game: DataFrame, play_event: DataFrame) -> DataFrame:
    """Who starts each game for either side, with days of rest, recent pitches and the record of the last five outings."""
    stints = materialize(pitcher_stints(fact, play_event))
    outings = stints.groupBy("pitcher_id", "game_id").agg(
        F.sum("pitches").alias("pitches"), F.sum("speed").alias("speed"), F.sum("timed").alias("timed"),
        F.count_if("ended").alias("at_bats"), F.count_if("strikeout").alias("strikeouts"),
    ).join(game.select("game_id", "game_date"), "game_id").withColumn("day", F.unix_date("game_date"))
    career = Window.partitionBy("pitcher_id").orderBy("game_date", "game_id")
    week = Window.partitionBy("pitcher_id").orderBy("day").rangeBetween(-TIRING_DAYS, Window.currentRow)
    rest_of_day = Window.partitionBy("pitcher_id", "day").orderBy("game_id").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    recent = career.rowsBetween(-FORM_OUTINGS, -1)
    total = {c: F.coalesce(F.sum(c).over(recent), F.lit(0)) for c in ("at_bats", "strikeouts", "timed")}
    form = outings.select(
        "pitcher_id", "game_id",
        F.coalesce(F.datediff("game_date", F.lag("game_date").over(career)), F.lit(FIRST_GAME)).cast("int").alias("days_rest"),
        (F.sum("pitches").over(week) - F.sum("pitches").over(rest_of_day)).alias("pitches_7_days"),
        total["at_bats"].alias("at_bats"), total["strikeouts"].alias("strikeouts"),
        mean_or_null(F.sum("speed").over(recent), total["timed"]).alias("avg_speed"),
    )
    return starting_pitchers(stints).join(form, ["game_id", "pitcher_id"]).select(
        "game_id", "home", "pitcher_id", "days_rest", "pitches_7_days", "at_bats", "strikeouts", "avg_speed")


def pitch_mix_by_count(fact: DataFrame, game: DataFrame, pitch_type: DataFrame, usual_pitches: float = 100.0) -> DataFrame:
    """How likely each pitcher is to throw each type in each count, learnt from all seasons but the latest.

    A pitcher's shares in one count and against one side of the plate are drawn
    towards the pitcher's overall shares, which weigh as much as `usual_pitches` pitches.
    """
    rows = fact.where(F.col("pitch_type_id").isNotNull() & F.col("stand").isNotNull() & F.col("balls").between(0, 3) & F.col("strikes").between(0, 2))
    cell = ["pitcher_id", "balls", "strikes", "stand", "pitch_type_id"]
    seasons = rows.join(game.select("game_id", F.year("game_date").alias("season")), "game_id")
    counts = materialize(seasons.groupBy("season", *cell).agg(F.count("*").alias("n")))
    latest = counts.select(F.max("season")).scalar()
    learnt = counts.where(F.col("season") < latest).groupBy(*cell).agg(F.sum("n").alias("n"))
    # Every combination of the few counts, sides and types that occur, for each pitcher.
    cells = counts.select("pitcher_id").distinct()
    for part in cell[1:]:
        cells = cells.select("*", F.explode(counts.select(F.collect_set(part)).scalar()).alias(part))
    known = cells.join(learnt, cell, "left").fillna(0, ["n"]).repartition("pitcher_id")
    in_all = F.sum("n").over(Window.partitionBy("pitcher_id"))
    of_type = F.sum("n").over(Window.partitionBy("pitcher_id", "pitch_type_id"))
    in_cell = F.sum("n").over(Window.partitionBy(*cell[:-1]))
    types = counts.select(F.count_distinct("pitch_type_id")).scalar()
    chance = (F.col("n") + F.lit(usual_pitches) * (of_type + 1) / (in_all + types)) / (in_cell + F.lit(usual_pitches))
    names = pitch_type.select(F.col("id").alias("pitch_type_id"), F.col("value").alias("pitch_type"))
    return known.withColumn("chance", chance).join(names, "pitch_type_id").select("pitcher_id", "balls", "strikes", "stand", "pitch_type", "chance")
