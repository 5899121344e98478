"""Plan shape of the fact-level jobs: no Python UDF, no cross join, no single-partition window."""

import pytest
from pyspark.sql import functions as F

from pitchlake import jobs
from pitchlake.plans import warehouse
from pitchlake.schemas import RAW_KEY
from pitchlake.sources.tables import read_table

FACT_JOBS = [
    "build_pitch_fact", "pitcher_pitch_sequences", "pitch_running_average", "outcome_frequencies",
    "count_at_bats", "flag_valid_games", "team_rest_travel", "pitcher_game_summary",
]
GLOBAL_RESULTS = {"outcome_frequencies", "count_at_bats"}
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", FACT_JOBS)
def test_fact_plans_stay_native_and_partitioned(spark, data_root, name):
    plan = physical_plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"
    # Global results (a count, a ranking of one row per outcome) finish in one
    # partition after partial aggregation; row-level results never do.
    if name not in GLOBAL_RESULTS:
        assert "SinglePartition" not in plan, f"{name} gathers rows into one partition"


def test_fact_build_has_one_shuffle(spark, data_root):
    plan = physical_plan(jobs.build_pitch_fact(spark, f"{data_root}/sf0.001"))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "SortAggregate" not in plan


def test_stadiums_shuffle_no_document_text(spark, data_root):
    plan = jobs.extract_stadiums(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    aggregates = [line for line in plan.splitlines() if "Aggregate(" in line]
    assert aggregates and not any("game_data" in line.partition("functions=")[2] for line in aggregates)


def test_revisions_shuffle_no_whole_rows(spark, data_root):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # so a small table is planned like a large one
    try:
        plan = physical_plan(jobs.repull_revisions(spark, f"{data_root}/sf0.01"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan


def test_pitches_loaded_once_are_stored_without_a_shuffle(spark, data_root):
    raw = read_table(spark, f"{data_root}/sf0.01", "raw_pitches")
    once = raw.dropDuplicates(list(RAW_KEY)).localCheckpoint()
    dimensions = warehouse.Warehouse(raw).dimensions
    later, earlier = F.col("game_date") >= "2016-01-01", F.col("game_date") < "2016-01-01"
    stored = warehouse.build_whole_fact(once.where(earlier), dimensions)
    games = once.where(later).select(F.col("game_pk").cast("int").alias("game_id")).distinct()
    unseen = warehouse.unseen_pitches(once.where(later), dimensions, stored, games)
    assert "Exchange hashpartitioning" not in physical_plan(stored) + physical_plan(unseen)
    assert stored.count() + unseen.count() == warehouse.build_whole_fact(raw, dimensions).count()


def test_pitches_get_their_date_without_a_shuffle_join(spark, data_root):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # so a small table is planned like a large one
    try:
        plan = physical_plan(warehouse.Warehouse(read_table(spark, f"{data_root}/sf0.01", "raw_pitches")).dated_fact)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
