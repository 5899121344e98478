"""Working on a stored star schema: lookups, words for ids, and batches that add only what is new."""

import os
from glob import glob

import pytest
from pyspark.sql import functions as F

from pitchlake import jobs
from pitchlake.plans import analysis, stored_schema, warehouse
from pitchlake.plans.staging import passing_rows
from pitchlake.schemas import RAW_COLUMNS


@pytest.fixture(scope="module")
def folder(spark, data_root):
    from pitchlake.sources.workspace import fresh_dir

    target = fresh_dir(spark, "schema")
    jobs.build_star_schema(spark, f"{data_root}/sf0.001", target)
    return target


def test_point_lookup_filters_the_scan(spark, folder):
    schema = stored_schema.StoredStarSchema(spark, folder)
    game, at_bat = schema.fact.select("game_id", "at_bat_number").first()
    found = analysis.at_bat_pitches(schema.fact, game, at_bat)
    assert found.count() > 0
    assert f"EqualTo(game_id,{game})" in found._jdf.queryExecution().executedPlan().toString()


def test_details_spell_out_every_pitch(spark, data_root, folder):
    """Each detail equals the staged text of its pitch; players' names come from their tables."""
    details = jobs.stored_pitch_details(spark, f"{data_root}/sf0.001", folder)
    assert details.count() == stored_schema.StoredStarSchema(spark, folder).fact.count()
    raw = passing_rows(spark.read.parquet(f"{data_root}/sf0.001/raw_pitches.parquet"))
    texts = ["home_team", "away_team", "pitch_type", F.col("description").alias("play_description"), F.col("events").alias("play_event")]
    keys = [F.col(a).cast("int").alias(b) for a, b in (("game_pk", "game_id"), ("at_bat_number", "at_bat_number"), ("pitch_number", "pitch_number"))]
    staged = raw.select(*keys, F.to_date("game_date").alias("game_date"), *texts).replace("NaN", None)
    assert details.select(*staged.columns).exceptAll(staged).count() == 0
    named = details.where("pitcher_name is not null").select("pitcher_name").distinct()
    assert named.count() > 0 and named.exceptAll(raw.select("player_name").distinct()).count() == 0


def test_second_load_of_a_batch_adds_nothing(spark, data_root, scratch):
    tables = {n: spark.read.parquet(f"{data_root}/sf0.001/{n}.parquet") for n in ("raw_pitches", "team_zones", "player_names")}
    days = passing_rows(tables["raw_pitches"])
    first = days.where(F.col("game_date") < "2017")

    def load(label, batch):
        stored_schema.load_batch(scratch, label, batch, tables["team_zones"], tables["player_names"])

    def files():
        root = scratch.removeprefix("file:")
        return {f: os.stat(f).st_mtime_ns for f in glob(f"{root}/**/*.parquet", recursive=True)}

    load(1, first)
    before = files()
    load(2, first)
    assert before.items() <= files().items()
    added = {r["season"]: r for r in stored_schema.added_per_season(spark, scratch, [1, 2]).collect()}
    assert added[1]["new_pitches"] > 0 and set(added[2][1:]) == {0}

    ids = {name: stored_schema.StoredStarSchema(spark, scratch).dictionary(name) for name in stored_schema.DICTIONARIES}
    ids = {name: set(map(tuple, df.collect())) for name, df in ids.items()}
    load(3, days)
    schema = stored_schema.StoredStarSchema(spark, scratch)
    for name, stored in ids.items():
        grown = schema.dictionary(name).collect()
        assert stored <= set(map(tuple, grown)) and sorted(r["id"] for r in grown) == list(range(1, len(grown) + 1))
    assert schema.fact.count() == days.select("game_pk", "at_bat_number", "pitch_number").distinct().count()


@pytest.mark.parametrize("name", [
    "outcome_frequencies", "count_typed_pitches", "count_at_bats", "run_expectancy", "pitch_sequence", "pitcher_pitch_sequences",
    "team_rest_travel", "games_per_season", "flag_valid_games", "audit_missing_pitcher_names", "orphan_catchers"])
def test_analyses_give_the_same_from_a_stored_schema(spark, data_root, folder, name):
    job, source = getattr(jobs, name), f"{data_root}/sf0.001"
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(job(spark, source)) == rows(job(spark, source, schema_dir=folder))


def test_a_pitcher_lookup_skips_most_of_the_fact(spark, folder, scratch):
    """Bloom filters tell which row groups hold a pitcher, although ids are spread over their whole range everywhere."""
    pitches = spark.range(200_000).selectExpr("cast(id as int) as game_id", "cast(id div 1000 + (id % 7) * 1000 as int) as pitcher_id")
    options = warehouse.PLAYER_FILTERS | {"parquet.block.size": "65536", "parquet.block.size.row.check.min": "100", "parquet.page.size.row.check.min": "100"}
    pitches.coalesce(1).sortWithinPartitions("game_id").write.options(**options).parquet(scratch)

    def rows_read(pitcher):
        found = spark.read.parquet(scratch).where(F.col("pitcher_id") == pitcher)
        n = len(found.collect())
        scan = found._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
        return n, scan.metrics().get("numOutputRows").get().value()

    n, read = rows_read(3055)
    assert n > 100 and read < 40_000
    assert rows_read(6999) == (0, 0)


def test_many_tasks_share_the_rows_of_a_season(spark):
    # Made up for the test: long texts, so that few pitches take the room of a large season.
    text = F.concat(*[F.sha2(F.concat("id", F.lit(f"/{k}")), 512) for k in range(4)])
    values = {"game_date": F.lit("2016-05-01"), "inning_topbot": F.lit("Top"), "game_pk": F.lit("1"), "at_bat_number": F.col("id").cast("string"), "des": text}
    raw = spark.range(0, 40_000, 1, 1).select(*[values.get(c, F.lit("1")).alias(c) for c in RAW_COLUMNS])
    season = stored_schema.split_by_season(raw).where("season = 2016")
    assert season.count() == 40_000
    assert season.select(F.spark_partition_id()).distinct().count() > 1
