"""Questions asked of the pitch fact: outcome frequencies, counts, pitch
sequences, running averages and audits of missing names.

Sequences and running averages are per pitcher, and one pitcher can throw a
large share of all pitches, so they are computed in two phases (per pitcher
and game first, then within a game) rather than by one window per pitcher.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.operators.relational import anti_not_in, materialize
from pitchlake.operators.windows import mean_or_null, running_totals, sequence_positions
from pitchlake.schemas import FACT_KEY

PITCH_ORDER = list(FACT_KEY)


def outcome_frequencies(fact: DataFrame, play_event: DataFrame) -> DataFrame:
    """Pitches per play outcome, ranked most frequent first (ties by outcome text)."""
    counts = fact.where(F.col("play_event_id").isNotNull()).groupBy("play_event_id").agg(
        F.count(F.lit(1)).alias("pitches")
    )
    named = counts.join(
        play_event.select(F.col("id").alias("play_event_id"), F.col("value").alias("outcome")), "play_event_id"
    )
    # One row per outcome: the ranking window runs over the small aggregated table.
    w = Window.orderBy(F.col("pitches").desc(), F.col("outcome").asc())
    return named.select(F.row_number().over(w).cast("int").alias("rank"), "outcome", "pitches")


def count_typed_pitches(fact: DataFrame) -> DataFrame:
    return fact.agg(F.count_if(F.col("pitch_type_id").isNotNull()).cast("long").alias("pitches"))


def count_at_bats(fact: DataFrame) -> DataFrame:
    """Distinct (game, at-bat) pairs; a pair with a NULL field still counts."""
    return fact.agg(F.count_distinct(F.struct("game_id", "at_bat_number")).alias("at_bats"))


def typed_pitches(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("pitch_type_id").isNotNull())


def pitcher_pitch_sequences(fact: DataFrame) -> DataFrame:
    """Every pitcher's typed pitches numbered 1.. in (game id, at-bat, pitch) order."""
    rows = typed_pitches(fact).select("pitcher_id", *PITCH_ORDER, "pitch_type_id")
    seq = sequence_positions(rows, ["pitcher_id"], "game_id", PITCH_ORDER)
    return seq.select("pitcher_id", "seq", *PITCH_ORDER, "pitch_type_id")


def pitch_sequence(fact: DataFrame, pitcher_id: int) -> DataFrame:
    """One pitcher's typed pitches as a time series in game id order, not date order."""
    rows = typed_pitches(fact).where(F.col("pitcher_id") == F.lit(pitcher_id)).select(
        "pitcher_id", *PITCH_ORDER, "pitch_type_id", "release_speed", "play_event_id"
    )
    seq = sequence_positions(rows, ["pitcher_id"], "game_id", PITCH_ORDER)
    return seq.select("seq", *PITCH_ORDER, "pitch_type_id", "release_speed", "play_event_id")


def at_bat_pitches(fact: DataFrame, game_id: int, at_bat_number: int) -> DataFrame:
    """All pitches of one at-bat (point lookup by game and at-bat number)."""
    return fact.where((F.col("game_id") == F.lit(game_id)) & (F.col("at_bat_number") == F.lit(at_bat_number))).select(
        *PITCH_ORDER, "pitcher_id", "batter_id", "balls", "strikes", "pitch_type_id", "release_speed",
        "play_description_id", "play_event_id",
    )


def pitch_running_average(fact: DataFrame) -> DataFrame:
    """For each typed pitch: earlier pitches of its pitcher, their mean speed, and the mean for the same type."""
    rows = typed_pitches(fact).select("pitcher_id", *PITCH_ORDER, "pitch_type_id", "release_speed")
    overall = running_totals(rows, ["pitcher_id"], "game_id", PITCH_ORDER, ["release_speed"], prefix="all")
    both = running_totals(
        overall, ["pitcher_id", "pitch_type_id"], "game_id", PITCH_ORDER, ["release_speed"], prefix="same", counted_from=rows
    )
    return both.select(
        "pitcher_id",
        (F.col("all_rows") + 1).cast("long").alias("seq"),
        *PITCH_ORDER,
        "pitch_type_id",
        F.col("all_rows").cast("long").alias("prior_pitches"),
        mean_or_null(F.col("all_sum_release_speed"), F.col("all_count_release_speed")).alias("prior_avg_speed"),
        mean_or_null(F.col("same_sum_release_speed"), F.col("same_count_release_speed")).alias("prior_avg_same_type"),
    )


def audit_missing_batter_names(fact: DataFrame, batter: DataFrame) -> DataFrame:
    """Typed pitches whose batter has no name in the batter table."""
    unnamed = batter.where(F.col("batter_name").isNull()).select("batter_id")
    return typed_pitches(fact).join(unnamed, "batter_id", "left_semi").select(*PITCH_ORDER, "batter_id")


def audit_missing_pitcher_names(fact: DataFrame, pitcher: DataFrame) -> DataFrame:
    """Typed pitches whose pitcher has no name in the pitcher table."""
    unnamed = pitcher.where(F.col("name").isNull()).select("pitcher_id")
    return typed_pitches(fact).join(unnamed, "pitcher_id", "left_semi").select(*PITCH_ORDER, "pitcher_id")


def run_expectancy(fact: DataFrame) -> DataFrame:
    """Average runs still scored in a half-inning from each state of outs and occupied bases.

    An at-bat counts once, by its first pitch. Its runs are the batting team's
    highest score after a pitch of the half-inning less its score at that first
    pitch. Half-innings without any score after a pitch are left out.
    """
    half = ["game_id", "inning", "inning_topbot"]
    away = F.col("inning_topbot") == 1
    bases = F.concat(*[F.when(F.col(c).isNotNull(), "1").otherwise("0") for c in ("on_1b", "on_2b", "on_3b")])
    start = F.struct(F.col("outs_when_up").alias("outs"), bases.alias("bases"),
                     F.when(away, F.col("away_score")).otherwise(F.col("home_score")).alias("score"))
    after = F.when(away, F.col("post_away_score")).otherwise(F.col("post_home_score"))
    at_bats = fact.groupBy(*half, "at_bat_number").agg(F.min_by(start, "pitch_number").alias("start"), F.max(after).alias("after"))
    final = F.max("after").over(Window.partitionBy(*half))
    runs = at_bats.select("start.outs", "start.bases", (final - F.col("start.score")).alias("runs"), final.alias("final"))
    return runs.where(F.col("final").isNotNull()).groupBy("outs", "bases").agg(
        F.count("*").alias("at_bats"), F.avg("runs").alias("avg_runs"))


def orphan_catchers(fact: DataFrame, batter: DataFrame) -> DataFrame:
    """Distinct catcher ids that are NOT IN the batter ids (SQL NULL rules)."""
    catchers = fact.select(F.col("fielder_2_1").alias("catcher_id")).where(F.col("catcher_id").isNotNull()).distinct()
    return anti_not_in(catchers, "catcher_id", batter, "batter_id")


def player_name_conflicts(player_names: DataFrame) -> DataFrame:
    """Player ids listed more than once, with the number of distinct spellings and any NULL name."""
    return (
        player_names.groupBy("player_id")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count_distinct("player_name").alias("names"),
            F.max(F.col("player_name").isNull()).alias("has_null"),
        )
        .where(F.col("listings") >= 2)
    )


def pitcher_game_summary(fact: DataFrame) -> DataFrame:
    """Per pitcher and game: pitches, typed pitches, and mean and top release speed.

    A hash aggregate with map-side combining, so a pitcher's share of the
    pitches never meets in one task before it is reduced.
    """
    return fact.groupBy("pitcher_id", "game_id").agg(
        F.count(F.lit(1)).alias("pitches"),
        F.count("pitch_type_id").alias("typed_pitches"),
        F.avg("release_speed").alias("mean_release_speed"),
        F.max("release_speed").alias("max_release_speed"),
    )


HITS = ("single", "double", "triple", "home_run")
# A batter's form is taken from this many games before the current one.
FORM_GAMES = 5


def _outcome_ids(play_event: DataFrame, outcomes: Sequence[str]) -> DataFrame:
    return play_event.where(F.col("value").isin(*outcomes)).select(F.col("id").alias("play_event_id"), F.lit(1).alias("_found"))


def batter_hot_zones(fact: DataFrame, game: DataFrame, play_event: DataFrame) -> DataFrame:
    """Before each game of a batter: pitches and hits per zone over the batter's five games before it.

    The fact is read once into counts per batter, game and zone. Each count is
    then handed to the five games after its own, found by their number in the
    batter's schedule, so no window runs over pitches.
    """
    marked = fact.join(_outcome_ids(play_event, HITS), "play_event_id", "left")
    counts = materialize(marked.groupBy("batter_id", "game_id", "zone").agg(F.count("*").alias("pitches"), F.count("_found").alias("hits")))
    schedule = Window.partitionBy("batter_id").orderBy("game_date", "game_id")
    games = counts.select("batter_id", "game_id").distinct().join(game.select("game_id", "game_date"), "game_id").select(
        "batter_id", "game_id", F.row_number().over(schedule).alias("_n"))
    later = F.explode(F.sequence(F.col("_n") + 1, F.col("_n") + FORM_GAMES))
    form = counts.where(F.col("zone").isNotNull()).join(games, ["batter_id", "game_id"]).select(
        "batter_id", "zone", "pitches", "hits", later.alias("_n"))
    sums = form.groupBy("batter_id", "_n", "zone").agg(F.sum("pitches").alias("pitches"), F.sum("hits").alias("hits"))
    return sums.join(games, ["batter_id", "_n"]).select("batter_id", "game_id", "zone", "pitches", "hits")


def pitch_type_matchups(fact: DataFrame, dimensions: DataFrame) -> DataFrame:
    """For each pitcher and batter who met: the pitcher's share of each pitch type and how the batter fares against it.

    The fact is read once into counts per pitcher, batter and type; shares and
    the batter's record are sums of those.
    """
    events = dimensions.where(F.col("dimension") == "play_event")
    types = dimensions.where(F.col("dimension") == "pitch_type").select(F.col("id").alias("pitch_type_id"), F.col("value").alias("pitch_type"))
    marked = typed_pitches(fact).join(_outcome_ids(events, ["home_run"]), "play_event_id", "left")
    counts = materialize(marked.groupBy("pitcher_id", "batter_id", "pitch_type_id").agg(F.count("*").alias("n"), F.count("_found").alias("runs")))
    thrown = counts.groupBy("pitcher_id", "pitch_type_id").agg(F.sum("n").alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("pitcher_id"))
    shares = thrown.select("pitcher_id", "pitch_type_id", share.alias("pitcher_share")).join(types, "pitch_type_id")
    faced = counts.groupBy("batter_id", "pitch_type_id").agg(F.sum("n").alias("_faced"), F.sum("runs").alias("_runs"))
    met = counts.select("pitcher_id", "batter_id").distinct()
    return met.join(shares, "pitcher_id").join(faced, ["batter_id", "pitch_type_id"], "left").select(
        "pitcher_id", "batter_id", "pitch_type", "pitcher_share",
        F.coalesce("_faced", F.lit(0)).alias("batter_pitches"), F.coalesce("_runs", F.lit(0)).alias("batter_home_runs"),
    )


def home_run_aftermath(fact: DataFrame, play_event: DataFrame) -> DataFrame:
    """What the next two batters of the half-inning did after each home run, and how many runners it brought in.

    An at-bat is described by its last pitch. Pitches are first combined per at-bat; only then are the few at-bats of
    a half-inning put in order.
    """
    runners = sum(F.col(base).isNotNull().cast("int") for base in ("on_1b", "on_2b", "on_3b"))
    last = F.struct("inning", "inning_topbot", "pitcher_id", "batter_id", "play_event_id", runners.alias("runners"))
    at_bats = fact.groupBy("game_id", "at_bat_number").agg(F.max_by(last, "pitch_number").alias("last"), F.count("*").alias("pitches"))
    named = at_bats.select("game_id", "at_bat_number", "last.*", "pitches").join(
        play_event.select(F.col("id").alias("play_event_id"), F.col("value").alias("outcome")), "play_event_id", "left")
    order = Window.partitionBy("game_id", "inning", "inning_topbot").orderBy("at_bat_number")
    before = [F.lag(F.struct("at_bat_number", "outcome", "runners", "pitcher_id"), k).over(order) for k in (1, 2)]
    pairs = named.withColumn("before", F.array(*before)).select("*", F.posexplode("before").alias("place", "hit"))
    return pairs.where(F.col("hit.outcome") == "home_run").select(
        "game_id", F.col("hit.at_bat_number").alias("at_bat_number"), (F.col("place") + 1).alias("position"), F.col("hit.runners").alias("runners"),
        "batter_id", "outcome", "pitches", (~F.col("pitcher_id").eqNullSafe(F.col("hit.pitcher_id"))).alias("pitcher_changed"))
