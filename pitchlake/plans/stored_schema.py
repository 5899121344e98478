"""A stored star schema: open it for analyses, and add batches of staging to it.

`StoredStarSchema` offers the same tables as `Warehouse`, read from where they
are stored, so every analysis runs on either. Filters on the pitch key reach
the stored fact's row groups.

`load_batch` appends what isn't stored yet. Each batch writes to folders of
its own (`<table>/season=<label>`), so stored files are never rewritten, and
how much a batch added can be read from the tables themselves.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlake.functions.cleaning import clean_int, parse_iso_date
from pitchlake.operators.relational import materialize
from pitchlake.plans import warehouse
from pitchlake.plans.staging import passing_rows, quarantine_bad_raw_rows
from pitchlake.schemas import CODE_DIMENSIONS, FACT_KEY, FACT_SPEC
from pitchlake.sources.tables import read_or_empty
from pitchlake.sources.versions import PublishedTable

# Bytes of a row group in the seasons' parts of staging. A row group is read by one task, so with Spark's default of
# 128 MB a few tasks would parse a whole season.
SEASON_ROW_GROUP = 4 << 20

DICTIONARIES = {dim: (f"{dim}_id", "code" if dim == "pitch_type" else "description") for dim, _ in CODE_DIMENSIONS}
TABLES = {
    "pitch": ", ".join(f"{name} {'double' if rule == 'double' else 'int'}" for name, _, rule in FACT_SPEC),
    "game": "game_id int, game_date date, home_team_id int, away_team_id int, is_valid boolean, game_type_id int",
    "pitcher": "pitcher_id int, name string, throws int",
    "batter": "batter_id int, batter_name string",
    "team": "team_id int, abbrev string, time_zone int",
} | {dim: f"{id_col} int, {text_col} string" for dim, (id_col, text_col) in DICTIONARIES.items()}


class StoredStarSchema:
    """The tables stored below `folder`; a table that isn't there yet is empty.

    Spark knows the size of stored tables, so joins broadcast the small ones
    by themselves and shuffle the others.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_or_empty(self.spark, f"{self.folder}/{name}", TABLES[name])

    @cached_property
    def fact(self) -> DataFrame:
        return self.table("pitch")

    @property
    def fact_without_codes(self) -> DataFrame:
        return self.fact

    @cached_property
    def game_typed(self) -> DataFrame:
        return self.table("game")

    @property
    def game(self) -> DataFrame:
        return self.game_typed.select("game_id", "game_date", "home_team_id", "away_team_id")

    @cached_property
    def pitcher(self) -> DataFrame:
        return self.table("pitcher")

    @cached_property
    def batter(self) -> DataFrame:
        return self.table("batter")

    @cached_property
    def team(self) -> DataFrame:
        return self.table("team")

    @property
    def team_ids(self) -> DataFrame:
        return self.team.select("team_id", "abbrev")

    def dictionary(self, name: str) -> DataFrame:
        id_col, text_col = DICTIONARIES[name]
        return self.table(name).select(F.col(id_col).alias("id"), F.col(text_col).alias("value"))

    @cached_property
    def dimensions(self) -> DataFrame:
        """(dimension, id, value) of all dictionaries."""
        parts = None
        for name, (id_col, text_col) in DICTIONARIES.items():
            part = self.table(name).select(F.lit(name).alias("dimension"), F.col(id_col).alias("id"), F.col(text_col).alias("value"))
            parts = part if parts is None else parts.unionByName(part)
        return parts


def pitch_details(schema: StoredStarSchema) -> DataFrame:
    """Every stored pitch in words; NULL where an id is NULL or has no text."""
    rows = schema.fact.select(*FACT_KEY, "pitcher_id", "batter_id", *warehouse.FACT_DICTIONARIES)
    rows = rows.join(schema.game, "game_id", "left")
    for side in ("home", "away"):
        codes = schema.team_ids.select(F.col("team_id").alias(f"{side}_team_id"), F.col("abbrev").alias(f"{side}_team"))
        rows = rows.join(codes, f"{side}_team_id", "left")
    rows = rows.join(schema.pitcher.select("pitcher_id", F.col("name").alias("pitcher_name")), "pitcher_id", "left")
    rows = rows.join(schema.batter, "batter_id", "left")
    for id_col, name in warehouse.FACT_DICTIONARIES.items():
        words = schema.dictionary(name).select(F.col("id").alias(id_col), F.col("value").alias(name))
        rows = rows.join(words, id_col, "left")
    return rows.select(
        *FACT_KEY, "game_date", "home_team", "away_team", "pitcher_name", "batter_name", "pitch_type", "play_description", "play_event"
    )


def new_codes(batch: DataFrame, stored: StoredStarSchema) -> DataFrame:
    """(dimension, id, value) of codes and teams that aren't stored, numbered after the largest stored id."""
    teams = stored.team_ids.select(F.lit(warehouse.TEAM_CODES).alias("dimension"), F.col("team_id").alias("id"), F.col("abbrev").alias("value"))
    known = stored.dimensions.unionByName(teams)
    unseen = warehouse.build_code_dimensions(batch, include_teams=True).drop("id").join(known, ["dimension", "value"], "left_anti")
    last = known.groupBy("dimension").agg(F.max("id").alias("_last"))
    place = F.row_number().over(Window.partitionBy("dimension").orderBy("value"))
    return unseen.withColumn("_place", place).join(last, "dimension", "left").select(
        "dimension", (F.coalesce("_last", F.lit(0)) + F.col("_place")).cast("int").alias("id"), "value"
    )


def load_batch(folder: str, label: int, batch: DataFrame, team_zones: DataFrame, player_names: DataFrame) -> None:
    """Add a batch of loadable staging rows to the schema stored at `folder`.

    Only rows whose key isn't stored are written; stored rows and ids stay as
    they are, so loading a batch again adds nothing.
    """
    spark = batch.sparkSession

    def append(table: str, rows: DataFrame) -> None:
        options = warehouse.PLAYER_FILTERS if table == "pitch" else {}
        rows.write.mode("append").options(**options).parquet(f"{folder}/{table}/season={label}")

    codes = materialize(new_codes(batch, StoredStarSchema(spark, folder)))
    for name in [r["dimension"] for r in codes.select("dimension").distinct().collect()]:
        new = codes.where(F.col("dimension") == name)
        if name == warehouse.TEAM_CODES:
            append("team", warehouse.attach_time_zones(new.select(F.col("id").alias("team_id"), F.col("value").alias("abbrev")), team_zones))
        else:
            id_col, text_col = DICTIONARIES[name]
            append(name, new.select(F.col("id").alias(id_col), F.col("value").alias(text_col)))

    stored = StoredStarSchema(spark, folder)
    games = materialize(warehouse.build_game_rows(batch, stored.team_ids, stored.dimensions))
    batters = batch.select(clean_int("batter").alias("batter_id")).join(stored.batter, "batter_id", "left_anti")
    new = {
        "pitch": lambda: warehouse.unseen_pitches(batch, stored.dimensions, stored.fact, games),
        "pitcher": lambda: warehouse.build_pitcher(batch).join(stored.pitcher, "pitcher_id", "left_anti"),
        "batter": lambda: warehouse.build_batter(batters, player_names),
    }
    # The three tables don't depend on each other, so their jobs share the cluster.
    with ThreadPoolExecutor(len(new)) as pool:
        list(pool.map(lambda table: append(table, new[table]()), new))
    # All pitches of a new game came with this batch.
    valid = warehouse.flag_valid_games(games, read_or_empty(spark, f"{folder}/pitch/season={label}", TABLES["pitch"]))
    append("game", games.join(stored.game, "game_id", "left_anti").join(valid, "game_id"))


def split_by_season(raw: DataFrame) -> DataFrame:
    """Loadable staging rows with their season, stored so that each season can be read by itself and by many tasks."""
    rows = passing_rows(raw).withColumn("season", F.year(parse_iso_date("game_date")))
    return materialize(rows, partition_by="season", **{"parquet.block.size": str(SEASON_ROW_GROUP)})


def load_by_season(raw: DataFrame, folder: str, team_zones: DataFrame, player_names: DataFrame) -> DataFrame:
    """Load staging season by season into the schema at `folder` and report what each season added.

    Staging is split by season once, and each load reads its own part. Rows
    that cannot be loaded go to `quarantine`, failed checks of the loaded
    schema to `violations`; each run publishes a new version of both.
    """
    spark = raw.sparkSession
    run = int(time.time())
    PublishedTable(f"{folder}/quarantine").publish(quarantine_bad_raw_rows(raw), run)
    batches = split_by_season(raw)
    seasons = sorted(r["season"] for r in batches.select("season").distinct().collect())
    for season in seasons:
        load_batch(folder, season, batches.where(F.col("season") == season).drop("season"), team_zones, player_names)
    schema = StoredStarSchema(spark, folder)
    violations = warehouse.star_schema_violations(
        schema.game_typed, schema.fact, schema.team, schema.pitcher, schema.batter, schema.dimensions
    )
    PublishedTable(f"{folder}/violations").publish(violations, run)
    return added_per_season(spark, folder, seasons)


def added_per_season(spark: SparkSession, folder: str, seasons: list[int]) -> DataFrame:
    """Rows that each season's load added to the stored tables; counting reads no column."""
    gains = {"pitch": "new_pitches", "game": "new_games", "pitcher": "new_pitchers", "batter": "new_batters", "team": "new_teams"}
    added = spark.createDataFrame([(s,) for s in seasons], "season int")
    for name in TABLES:
        rows = read_or_empty(spark, f"{folder}/{name}", f"{TABLES[name]}, season int").groupBy("season")
        added = added.unionByName(rows.agg(F.count("*").alias(gains.get(name, "new_codes"))), allowMissingColumns=True)
    columns = [*gains.values(), "new_codes"]
    return added.groupBy("season").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in columns])
