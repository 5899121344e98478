"""Checks and profiles of the all-text staging table, before anything is typed.

Staging rows are the pitches exactly as landed. These jobs decide which rows
can be loaded strictly (quarantine), profile which columns ever hold values,
list code domains, find repeated pitch keys from re-pulled days, and count
what was loaded per calendar day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.cleaning import clean_int, is_missing, missing_to_null, parse_iso_date, strict_int_text
from pitchlake.operators.relational import bounded_broadcast
from pitchlake.schemas import RAW_KEY, REQUIRED_INT_COLUMNS

REASON = "_reason"

# Most pitches with differing copies that are looked up by a broadcast; beyond it, the lookup is a shuffle join.
MAX_REVISED_PITCHES = 4_000_000

# Categorical staging columns whose value domains are reviewed before encoding.
CATEGORICAL_COLUMNS = (
    "pitch_type", "game_type", "p_throws", "stand", "type", "bb_type", "inning_topbot",
    "if_fielding_alignment", "of_fielding_alignment", "events", "description", "home_team", "away_team",
)


def quarantine_reason() -> Column:
    """The first required column a staging row cannot be read from, or NULL when it passes."""
    checks = [F.when(~strict_int_text(c), F.lit(c)) for c in REQUIRED_INT_COLUMNS]
    checks.append(F.when(parse_iso_date("game_date").isNull(), F.lit("game_date")))
    checks.append(F.when(~F.coalesce(F.col("inning_topbot").isin("Top", "Bot"), F.lit(False)), F.lit("inning_topbot")))
    return F.coalesce(*checks)


def quarantine_bad_raw_rows(raw: DataFrame) -> DataFrame:
    """Staging rows that cannot be loaded strictly: key texts and the first failing column."""
    return raw.select(*RAW_KEY, quarantine_reason().alias("reason")).where(F.col("reason").isNotNull())


def passing_rows(raw: DataFrame) -> DataFrame:
    """Staging rows whose required values can all be read."""
    return raw.where(quarantine_reason().isNull())


def profile_empty_columns(raw: DataFrame) -> DataFrame:
    """Per staging column: rows with a real value, all rows, and whether it is always missing."""
    cols = raw.columns
    counts = raw.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(~is_missing(F.col(f"`{c}`"))).alias(f"c{i}") for i, c in enumerate(cols)],
    )
    pairs = ", ".join(f"'{c}', c{i}" for i, c in enumerate(cols))
    return counts.selectExpr(f"stack({len(cols)}, {pairs}) AS (column_name, present)", "_rows AS rows").select(
        "column_name",
        F.col("present").cast("long").alias("present"),
        F.col("rows").cast("long").alias("rows"),
        (F.col("present") == 0).alias("all_missing"),
    )


def raw_value_domains(raw: DataFrame, columns=CATEGORICAL_COLUMNS) -> DataFrame:
    """Distinct stored values with row counts for each categorical column; NULL is its own value."""
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    long = raw.selectExpr(f"stack({len(columns)}, {pairs}) AS (column_name, value)")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def duplicate_pitch_keys(raw: DataFrame) -> DataFrame:
    """Pitch keys (as text) found in two or more staging rows, with copies and distinct whole rows.

    Rows of one key are told apart by two hashes (96 bits) of all values, so only
    keys and hashes are shuffled. Hashes pass over NULLs, so which values are NULL is hashed too.
    """
    values = [F.col(f"`{c}`") for c in raw.columns]
    nulls = [v.isNull() for v in values]
    whole = F.struct(F.xxhash64(*values, *nulls), F.hash(*nulls, *values))
    return (
        raw.select(*RAW_KEY, whole.alias("_row"))
        .groupBy(*RAW_KEY)
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("_row").alias("distinct_rows"))
        .where(F.col("copies") >= 2)
    )


def repull_revisions(raw: DataFrame) -> DataFrame:
    """Per staging column, the pitches loaded more than once whose copies disagree or of which only some hold a value.

    Equal copies count nowhere, so pitches with differing copies are found first,
    from two hashes a row. Only their rows are then compared, by a 64-bit hash of each value.
    """
    columns = [c for c in raw.columns if c not in RAW_KEY]
    texts = [F.col(f"`{c}`") for c in columns]
    # Hashes pass over NULLs, so which values are NULL is hashed too.
    hashed = raw.select(F.xxhash64(*RAW_KEY).alias("_key"), F.xxhash64(*texts, *[t.isNull() for t in texts]).alias("_row"))
    differing = hashed.groupBy("_key").agg(F.min("_row").alias("_low"), F.max("_row").alias("_high")).where("_low <> _high").select("_key")
    values = [F.when(~is_missing(t), F.xxhash64(t)).alias(f"v{i}") for i, t in enumerate(texts)]
    rows = raw.withColumn("_key", F.xxhash64(*RAW_KEY)).join(bounded_broadcast(differing, MAX_REVISED_PITCHES), "_key", "left_semi")
    spread = [f(f"v{i}").alias(f"{name}{i}") for i in range(len(columns)) for name, f in (("low", F.min), ("high", F.max), ("held", F.count))]
    pitches = rows.select(*RAW_KEY, *values).groupBy(*RAW_KEY).agg(F.count("*").alias("_copies"), *spread)
    found = pitches.agg(*[
        count for i in range(len(columns)) for count in (
            F.count_if(F.col(f"low{i}") != F.col(f"high{i}")).alias(f"revised{i}"),
            F.count_if((F.col(f"held{i}") > 0) & (F.col(f"held{i}") < F.col("_copies"))).alias(f"partly{i}"))])
    lines = ", ".join(f"'{c}', revised{i}, partly{i}" for i, c in enumerate(columns))
    return found.selectExpr(f"stack({len(columns)}, {lines}) AS (column_name, revised, partly_missing)")


def count_pitchers(raw: DataFrame) -> DataFrame:
    """Exact number of distinct non-NULL pitcher texts."""
    return raw.agg(F.count_distinct("pitcher").alias("pitchers"))


def approx_count_pitchers(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct pitcher texts."""
    return raw.agg(F.approx_count_distinct("pitcher", rsd).cast("double").alias("pitchers"))


def approx_count_at_bats(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct (game, at-bat) pairs among loadable rows.

    Repeated copies of a pitch do not change a distinct count, so the estimate
    needs no de-duplication shuffle.
    """
    ok = passing_rows(raw)
    pair = F.struct(clean_int("game_pk").alias("g"), clean_int("at_bat_number").alias("a"))
    return ok.agg(F.approx_count_distinct(pair, rsd).cast("double").alias("at_bats"))


def backfill_calendar(raw: DataFrame, after: dt.date, through: dt.date) -> DataFrame:
    """Every day in (after, through] with its number of staging rows, zero when nothing loaded."""
    spark = raw.sparkSession
    lo, hi = after.isoformat(), through.isoformat()
    per_day = (
        raw.where((F.col("game_date") > lo) & (F.col("game_date") <= hi))
        .groupBy("game_date")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    calendar = spark.range(1).select(
        F.explode(F.sequence(F.date_add(F.lit(after), 1), F.lit(through))).alias("day")
    ).withColumn("game_date", F.date_format("day", "yyyy-MM-dd"))
    return calendar.join(per_day, "game_date", "left").select(
        "day", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")
    )


def pitcher_hand_conflicts(raw: DataFrame) -> DataFrame:
    """Pitchers whose loadable rows name more than one hand or more than one name.

    The (pitcher, hand, name) triples are de-duplicated first, so the
    distinct counts run over a table the size of the roster, not the pitches.
    """
    triples = passing_rows(raw).select(
        clean_int("pitcher").alias("pitcher_id"),
        missing_to_null("p_throws").alias("hand"),
        missing_to_null("player_name").alias("name"),
    ).distinct()
    return (
        triples.groupBy("pitcher_id")
        .agg(F.count_distinct("hand").alias("hands"), F.count_distinct("name").alias("names"))
        .where((F.col("hands") > 1) | (F.col("names") > 1))
    )


def reconcile_load(raw: DataFrame, quarantined: DataFrame, fact: DataFrame) -> DataFrame:
    """Per game: staged rows, and how many of them were quarantined, dropped as repeats of a pitch, or loaded.

    Staged rows and repeats are counted in staging, the others in the written
    tables, so a lost or doubled row shows as a difference. Rows whose game id
    isn't an integer share one row without game id.
    """
    game_id = F.when(strict_int_text("game_pk"), clean_int("game_pk")).alias("game_id")
    key = [game_id, clean_int("at_bat_number").alias("_a"), clean_int("pitch_number").alias("_p"), quarantine_reason().isNull().alias("_ok")]
    copies = raw.select(*key).groupBy("game_id", "_a", "_p", "_ok").agg(F.count("*").alias("_n"))
    staged = copies.groupBy("game_id").agg(
        F.sum("_n").alias("staged"), F.sum(F.when(F.col("_ok"), F.col("_n") - 1).otherwise(0)).alias("repeats"))
    parts = staged.select("game_id", "staged", F.lit(0).alias("quarantined"), "repeats", F.lit(0).alias("loaded")).unionByName(
        quarantined.groupBy(game_id).agg(F.count("*").alias("quarantined")), allowMissingColumns=True).unionByName(
        fact.groupBy("game_id").agg(F.count("*").alias("loaded")), allowMissingColumns=True)
    counts = ["staged", "quarantined", "repeats", "loaded"]
    return parts.groupBy("game_id").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
