"""Jobs on small hand-built tables whose results are known."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from pitchlake import jobs
from pitchlake.plans import analysis, features, staging, warehouse
from pitchlake.plans.staging import passing_rows
from pitchlake.schemas import FACT_KEY, FACT_REQUIRED, REQUIRED_INT_COLUMNS


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_batter_names_come_from_the_name_list(spark):
    fact = spark.createDataFrame([(1,), (1,), (2,), (3,)], "batter_id int")
    names = spark.createDataFrame([(1, "Doe, Al"), (1, "AL DOE"), (2, None), (9, "Not seen")], "player_id long, player_name string")
    batter = {r["batter_id"]: r["batter_name"] for r in warehouse.build_batter(fact, names).collect()}
    assert set(batter) == {1, 2, 3}
    assert batter[1] in ("Doe, Al", "AL DOE") and batter[2] is None and batter[3] is None


def test_miles_travelled(spark):
    day = dt.date(2020, 4, 1)
    games = [(i, day + dt.timedelta(days=i // 2), home, away) for i, (home, away) in enumerate([(1, 2), (1, 2), (2, 1), (3, 1), (2, 1)])]
    game = spark.createDataFrame(games, "game_id int, game_date date, home_team_id int, away_team_id int")
    parks = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 90.0)], "team_id int, lat double, long double")
    found = {(r["game_id"], r["team_id"]): r["miles"] for r in features.team_miles_travelled(game, parks).collect()}
    quarter = 6371 * math.pi / 2 / 1.609344
    assert found == {(0, 1): None, (0, 2): None, (1, 1): 0, (1, 2): 0, (2, 1): pytest.approx(quarter), (2, 2): pytest.approx(quarter),
                     (3, 1): None, (3, 3): None, (4, 1): None, (4, 2): 0}


def test_run_expectancy(spark):
    schema = ("game_id int, inning int, inning_topbot int, at_bat_number int, pitch_number int, outs_when_up int, on_1b int, on_2b int,"
              "on_3b int, away_score int, home_score int, post_away_score int, post_home_score int")
    fact = [
        (1, 1, 1, 1, 1, 0, None, None, None, 0, 5, 0, 5), (1, 1, 1, 1, 2, 0, None, None, None, 0, 5, None, 5),
        (1, 1, 1, 2, 2, 0, 7, None, None, 0, 5, 2, 5), (1, 1, 1, 3, 1, 1, None, None, None, 2, 5, 2, 5),
        (1, 1, 0, 4, 1, 0, None, None, None, 2, 5, 2, 6), (1, 2, 1, 5, 1, 0, None, None, 8, 2, 6, None, 6),
    ]
    assert rows(analysis.run_expectancy(spark.createDataFrame(fact, schema))) == [(0, "000", 2, 1.5), (0, "100", 1, 2.0), (1, "000", 1, 0.0)]


def test_each_schema_fault_is_reported(spark):
    """One clean schema, then one planted fault per check."""
    columns = list(warehouse.CHECKED_FACT_COLUMNS)
    fact = [dict.fromkeys(columns, 1), dict.fromkeys(columns, 1) | {"pitch_number": 2}]
    tables = {
        "game": ([(1, dt.date(2020, 1, 1), 1, 1, 1)], "game_id int, game_date date, home_team_id int, away_team_id int, game_type_id int"),
        "team": ([(1, "AA")], "team_id int, abbrev string"), "pitcher": ([(1,)], "pitcher_id int"), "batter": ([(1,)], "batter_id int"),
        "dims": ([(name, 1, "x") for name, _ in warehouse.CODE_DIMENSIONS], "dimension string, id int, value string"),
    }

    def faults(changed_fact=fact, **changed):
        pitch = spark.createDataFrame([tuple(r[c] for c in columns) for r in changed_fact], ", ".join(f"{c} int" for c in columns))
        made = {n: spark.createDataFrame(changed.get(n, data), schema) for n, (data, schema) in tables.items()}
        return warehouse.star_schema_violations(made["game"], pitch, made["team"], made["pitcher"], made["batter"], made["dims"]).count()

    assert faults() == 0
    assert faults([fact[0], fact[1] | {"balls": None}]) == 1
    assert faults([*fact, fact[0]]) == 1
    assert faults([fact[0], fact[1] | {"pitcher_id": 5}]) == 1
    assert faults(team=[(1, "AA"), (2, "AA")]) == 1
    assert faults(batter=[(1,), (1,)]) == 1
    assert faults(game=[(1, dt.date(2020, 1, 1), 1, 7, 1)]) == 1
    assert set(FACT_REQUIRED) | set(FACT_KEY) <= set(columns)


def test_fact_by_season_reads_one_season(spark, data_root, scratch):
    stored = jobs.pitch_fact_partitioned(spark, f"{data_root}/sf0.001", scratch)
    assert stored.count() == jobs.build_pitch_fact(spark, f"{data_root}/sf0.001").count()
    assert stored.where("season <> year(game_date) or season is null").count() == 0
    season = stored.select("season").first()[0]
    one = stored.where(stored.season == season)
    assert all(f"season={season}/" in f for f in one.inputFiles()) or "PartitionFilters: [isnotnull(season" in one._jdf.queryExecution().toString()


def test_every_staged_row_is_stored_or_quarantined(spark, data_root, scratch):
    jobs.build_star_schema(spark, f"{data_root}/odd", scratch).collect()
    raw = spark.read.parquet(f"{data_root}/odd/raw_pitches.parquet")
    loadable = passing_rows(raw)
    assert spark.read.parquet(f"{scratch}/quarantine").count() + loadable.count() == raw.count()
    assert spark.read.parquet(f"{scratch}/pitch").count() == loadable.select("game_pk", "at_bat_number", "pitch_number").distinct().count()


def test_team_codes_are_kept_exactly(spark):
    """A team may be spelled like a missing value; a game without a team code is left out."""
    columns = ["game_pk", "home_team", "away_team", "game_type", "pitch_type", "events", "description"]
    raw = spark.createDataFrame([("1", "NaN", "BOS", "R", "NaN", None, "ball"), ("2", "BOS", None, "R", "FF", "walk", "ball")], ", ".join(f"{c} string" for c in columns))
    found = rows(warehouse.build_code_dimensions(raw, include_teams=True))
    assert [r for r in found if r[0] in ("team", "pitch_type")] == [("pitch_type", 1, "FF"), ("team", 1, "BOS"), ("team", 2, "NaN")]
    required = {c: F.lit("1") for c in REQUIRED_INT_COLUMNS if c != "game_pk"} | {"game_date": F.lit("2020-04-01"), "inning_topbot": F.lit("Top")}
    games = warehouse.Warehouse(raw.withColumns(required)).game_rows.collect()
    assert [(g["game_id"], g["home_team_id"], g["away_team_id"]) for g in games] == [(1, 2, 1)]


def test_copies_that_differ_in_which_value_is_missing(spark):
    raw = spark.createDataFrame([("1", "1", "1", "x", None), ("1", "1", "1", None, "x"), ("1", "1", "2", "x", None)] * 2,
                                "game_pk string, at_bat_number string, pitch_number string, a string, b string")
    assert rows(staging.duplicate_pitch_keys(raw)) == [("1", "1", "1", 4, 2), ("1", "1", "2", 2, 1)]
