"""Merging, extending and repairing stored tables: stored rows win and reruns change nothing."""

from pyspark.sql import functions as F

from pitchlake.operators.relational import materialize
from pitchlake.plans import warehouse
from pitchlake.schemas import FACT_KEY
from pitchlake.sources.tables import read_table


def bag(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def missing_from(stored, result):
    """Stored rows with no equal row (NULL equal to NULL) in the result."""
    s, r = stored.alias("s"), result.alias("r")
    cond = [F.col(f"s.{c}").eqNullSafe(F.col(f"r.{c}")) for c in stored.columns]
    return s.join(r, cond, "left_anti").count()


def test_merge_adds_unseen_keys_only_and_is_idempotent(spark, data_root, scratch):
    raw = read_table(spark, f"{data_root}/sf0.01", "raw_pitches")
    ws = warehouse.Warehouse(raw)
    stored = warehouse.build_pitch_fact(raw.where(F.col("game_date") < "2016-01-01"), ws.dimensions)
    batch = raw.where(F.col("game_date") >= "2015-01-01")
    stored.write.parquet(scratch)
    stored, key = materialize(stored), list(FACT_KEY)
    assert warehouse.merge_pitch_fact(spark, scratch, batch, ws.dimensions) == ws.fact.count() - stored.count() > 0
    merged = spark.read.parquet(scratch)
    assert merged.count() == merged.select(*key).distinct().count() == ws.fact.count()
    assert missing_from(stored, merged) == 0
    assert warehouse.merge_pitch_fact(spark, scratch, batch, ws.dimensions) == 0


def test_extend_dictionary_keeps_ids_and_numbers_after_largest(spark, data_root):
    raw = read_table(spark, f"{data_root}/sf0.01", "raw_pitches")
    early = warehouse.build_code_dimensions(raw.where(F.col("game_date") < "2012-01-01"))
    stored = early.where(F.col("dimension") == "pitch_type").select("id", "value")
    later = raw.where(F.col("game_date") >= "2012-01-01")
    extended = warehouse.extend_code_dimension(stored, later, "pitch_type")
    again = warehouse.extend_code_dimension(extended, later, "pitch_type")
    assert bag(extended, ["id", "value"]) == bag(again, ["id", "value"])
    old = dict((v, i) for i, v in stored.collect())
    new = dict((v, i) for i, v in extended.collect())
    assert all(new[v] == i for v, i in old.items())
    fresh = sorted(v for v in new if v not in old)
    assert [new[v] for v in fresh] == list(range(max(old.values(), default=0) + 1, max(old.values(), default=0) + 1 + len(fresh)))


def test_repair_nan_keeps_rows_and_other_values(spark):
    fact = spark.createDataFrame(
        [(1, 1, 1, float("nan"), 2.0, float("nan"), 9.5), (1, 1, 2, 3.0, None, 4.0, float("nan"))],
        "game_id int, at_bat_number int, pitch_number int, release_spin_rate double, spin_axis double, "
        "release_extension double, other double",
    )
    got = warehouse.repair_nan_measures(fact).orderBy("pitch_number").collect()
    assert [(r.release_spin_rate, r.spin_axis, r.release_extension) for r in got] == [(None, 2.0, None), (3.0, None, 4.0)]
    assert got[0].other == 9.5 and got[1].other != got[1].other
