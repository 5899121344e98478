"""Generic operators on small hand-built frames, checked against brute force."""

import math
import random
from pathlib import Path

from pyspark.sql import Window
from pyspark.sql import functions as F

from pitchlake.operators import quality
from pitchlake.operators.relational import (
    anti_not_in, assign_surrogate_keys, bounded_broadcast, count_distinct_tuple, first_per_key, insert_if_absent,
    key_set_difference, preview, sort_rows, top_k_per_group, union_distinct, update_from,
)
from pitchlake.operators.spatial import nearest_k
from pitchlake.operators.windows import running_totals, sequence_positions


def stored_files(folder):
    """Data files with their time of writing."""
    return {f.name: f.stat().st_mtime_ns for f in Path(folder.removeprefix("file:")).glob("*.parquet")}


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_insert_if_absent_appends_first_new_rows_only(spark, scratch):
    spark.createDataFrame([(1, "a")], "k int, v string").write.parquet(scratch)
    before = stored_files(scratch)
    new = spark.createDataFrame([(1, "b", 1), (2, "c", 2), (2, "d", 3)], "k int, v string, o int")
    assert insert_if_absent(scratch, new, ["k"], ["o"]) == 1
    assert rows(spark.read.parquet(scratch), "k", "v") == [(1, "a"), (2, "c")]
    after = stored_files(scratch)
    assert before.items() <= after.items()
    assert insert_if_absent(scratch, new, ["k"], ["o"]) == 0
    assert stored_files(scratch) == after


def test_update_from_overwrites_with_matched_null(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    source = spark.createDataFrame([(1, None)], "k int, w string")
    out = update_from(target, source, ["k"], {"v": "w"}, ["k"])
    assert rows(out, "k", "v") == [(1, None), (2, "b")]


def test_surrogate_keys_extend_after_largest_id(spark):
    existing = spark.createDataFrame([(1, "R")], "id int, value string")
    batch = spark.createDataFrame([("S",), ("D",), ("R",), (None,)], "value string")
    out = assign_surrogate_keys(batch, "value", "id", existing)
    assert rows(out, "id", "value") == [(1, "R"), (2, "D"), (3, "S")]


def test_not_in_rules(spark):
    probes = spark.createDataFrame([(1,), (2,), (None,)], "c int")
    assert rows(anti_not_in(probes, "c", spark.createDataFrame([(1,)], "b int"), "b"), "c") == [(2,)]
    with_null = spark.createDataFrame([(1,), (None,)], "b int")
    assert rows(anti_not_in(probes, "c", with_null, "b"), "c") == []
    empty = spark.createDataFrame([], "b int")
    assert anti_not_in(probes, "c", empty, "b").count() == 3


def test_tuple_count_includes_null_fields(spark):
    df = spark.createDataFrame([(1, None), (1, 2), (None, None), (1, 2)], "a int, b int")
    assert count_distinct_tuple(df, ["a", "b"], "n").first()["n"] == 3


def test_first_per_key_takes_whole_first_row(spark):
    df = spark.createDataFrame([(1, 3, "x", None), (1, 2, "y", 5), (2, 1, None, 7)], "k int, o int, a string, b int")
    assert rows(first_per_key(df, ["k"], ["o"]), "k", "o", "a", "b") == [(1, 2, "y", 5), (2, 1, None, 7)]


def test_key_set_difference(spark):
    a = spark.createDataFrame([("A",), ("B",)], "k string")
    b = spark.createDataFrame([("B",), ("C",), ("C",)], "k string")
    assert rows(key_set_difference(a, b, "k", "left", "right"), "k", "side") == [("A", "left"), ("C", "right")]


def test_sequence_positions_match_a_window_with_a_hot_key(spark):
    random.seed(7)
    data = []
    for i in range(3000):
        # Made up for the test: pitcher 1 throws about a third of all rows.
        pitcher = 1 if i % 3 == 0 else random.randint(2, 40)
        data.append((pitcher, random.randint(1, 60), random.randint(1, 80), i, random.choice([None, 80.0 + i % 7])))
    df = spark.createDataFrame(data, "p int, g int, ab int, n int, speed double")
    got = sequence_positions(df, ["p"], "g", ["g", "ab", "n"])
    w = Window.partitionBy("p").orderBy("g", "ab", "n")
    want = df.withColumn("seq", F.row_number().over(w))
    assert rows(got, "p", "g", "ab", "n", "seq") == rows(want, "p", "g", "ab", "n", "seq")
    totals = running_totals(df, ["p"], "g", ["g", "ab", "n"], ["speed"], prefix="x")
    frame = w.rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("n", F.coalesce(F.sum("speed").over(frame), F.lit(0.0)).alias("s"), F.count("speed").over(frame).alias("c"))
    got = totals.select("n", "x_sum_speed", "x_count_speed")
    assert [(n, round(s, 6), c) for n, s, c in rows(got, "n", "x_sum_speed", "x_count_speed")] == \
        [(n, round(s, 6), c) for n, s, c in rows(want, "n", "s", "c")]


def test_quality_checks_report_failures_only(spark):
    game = spark.createDataFrame([(1, None), (1, 5), (2, 9)], "game_id int, home int")
    team = spark.createDataFrame([(5,), (6,)], "team_id int")
    child = spark.createDataFrame([(5,), (7,), (None,)], "home int")
    checks = quality.union_checks(spark, [
        quality.check_not_null(game, "game", ["game_id", "home"]),
        quality.check_unique(game, "game", ["game_id"]),
        quality.check_foreign_key(child, "game", "home", team, "team_id"),
    ])
    assert rows(checks, "table_name", "check_name", "column_name", "violations") == [
        ("game", "foreign_key", "home", 1), ("game", "not_null", "home", 1), ("game", "unique", "game_id", 1),
    ]


def haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((math.radians(lon2) - math.radians(lon1)) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, a)))


def test_nearest_k_matches_brute_force_including_far_and_polar_sites(spark):
    random.seed(3)
    sites = [("s0", 40.0, -100.0), ("s1", 89.5, 10.0), ("s2", -10.0, 179.9), ("s3", 0.0, 0.0)]
    points = [(f"p{i:03d}", random.uniform(-90, 90), random.uniform(-180, 180)) for i in range(300)]
    points += [("near", 40.01, -100.01), ("twin_a", 40.02, -100.0), ("twin_b", 40.02, -100.0)]
    sdf = spark.createDataFrame(sites, "site string, lat double, lon double")
    pdf = spark.createDataFrame(points, "pid string, plat double, plon double")
    got = nearest_k(sdf, "site", "lat", "lon", pdf, "pid", "plat", "plon", 10)
    want = []
    for s, la, lo in sites:
        ranked = sorted(((haversine(la, lo, pla, plo), pid) for pid, pla, plo in points))[:10]
        want += [(s, i + 1, pid) for i, (_, pid) in enumerate(ranked)]
    assert rows(got, "site", "rank", "pid") == sorted(want)


def test_sorts_place_nulls_last_and_limits_keep_order(spark):
    df = spark.createDataFrame([(2,), (None,), (1,)], "v int")
    assert [r.v for r in sort_rows(df, ["v"]).collect()] == [1, 2, None]
    assert [r.v for r in sort_rows(df, ["v"], [True]).collect()] == [2, 1, None]
    assert [r.v for r in preview(df, 2, ["v"]).collect()] == [1, 2]


def test_top_k_union_distinct_and_bounded_broadcast(spark):
    df = spark.createDataFrame([("a", 3), ("a", 1), ("a", 2), ("b", 5)], "g string, d int")
    top = top_k_per_group(df, ["g"], [F.col("d")], 2)
    assert rows(top, "g", "rank", "d") == [("a", 1, 1), ("a", 2, 2), ("b", 1, 5)]
    home = spark.createDataFrame([("X",), ("Y",)], "c string")
    away = spark.createDataFrame([("Y",), ("Z",), ("Z",)], "c string")
    assert rows(union_distinct(home, away), "c") == [("X",), ("Y",), ("Z",)]
    small = bounded_broadcast(home, 10)
    plan = df.join(small.withColumnRenamed("c", "g"), "g").select("g")._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" in plan


def test_batched_foreign_keys_match_single_checks(spark):
    child = spark.createDataFrame([(1, 10), (2, 10), (3, None), (3, 11), (None, 12)], "a int, b int")
    pa = spark.createDataFrame([(1,), (2,)], "id int")
    pb = spark.createDataFrame([(10,)], "id int")
    batched = quality.check_foreign_keys(child, "t", [("a", pa, "id"), ("b", pb, "id")])
    single = quality.union_checks(spark, [
        quality.check_foreign_key(child, "t", "a", pa, "id"),
        quality.check_foreign_key(child, "t", "b", pb, "id"),
    ])
    cols = ["table_name", "check_name", "column_name", "violations"]
    assert rows(batched, *cols) == rows(single, *cols) == [("t", "foreign_key", "a", 2), ("t", "foreign_key", "b", 2)]
