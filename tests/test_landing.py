"""Daily landing files: exact round trip, replacement on rerun, loading by header name."""

import datetime as dt

from pyspark.sql import functions as F

from pitchlake.schemas import RAW_COLUMNS
from pitchlake.sources import landing
from pitchlake.sources.csv_folder import LINE_READ_OPTIONS
from pitchlake.sources.tables import read_table


def staging_sample(spark, data_root):
    raw = read_table(spark, f"{data_root}/odd", "raw_pitches")
    days = [r[0] for r in raw.select("game_date").distinct().orderBy("game_date").limit(3).collect()]
    return raw.where(F.col("game_date").isin(days)), days


def as_bag(df):
    return sorted(tuple("\0" if v is None else v for v in r) for r in df.select(*[F.col(f"`{c}`") for c in RAW_COLUMNS]).collect())


def test_daily_files_round_trip_and_rerun_replaces(spark, data_root, scratch):
    sample, days = staging_sample(spark, data_root)
    first = dt.date.fromisoformat(days[0]) - dt.timedelta(days=1)
    last = dt.date.fromisoformat(days[-1])
    written = landing.write_daily_csv(sample, scratch, first, last).collect()
    assert sorted(r.game_date.isoformat() for r in written) == sorted(days)
    assert len({r.file for r in written}) == len(days)
    rows, _, status = landing.read_landing_files(spark, landing.csv_files(spark, scratch))
    assert as_bag(rows) == as_bag(sample)
    assert all(r.accepted for r in status.collect())
    # A rerun for the same days replaces their files instead of appending.
    landing.write_daily_csv(sample, scratch, first, last).collect()
    rows, *_ = landing.read_landing_files(spark, landing.csv_files(spark, scratch))
    assert as_bag(rows) == as_bag(sample)


def test_load_matches_by_header_name_and_rejects_bad_headers(spark, data_root, scratch):
    sample, _ = staging_sample(spark, data_root)
    inbox = f"{scratch}/inbox"
    sample.coalesce(1).write.options(**landing.CSV_OPTIONS).csv(f"{inbox}/in_order")
    reordered = list(reversed(RAW_COLUMNS))
    sample.select(*[F.col(f"`{c}`") for c in reordered]).coalesce(1).write.options(**landing.CSV_OPTIONS).csv(f"{inbox}/reordered")
    sample.limit(2).select(*[F.col(f"`{c}`") for c in RAW_COLUMNS[1:]]).coalesce(1).write.options(**landing.CSV_OPTIONS).csv(f"{inbox}/short")
    spark.createDataFrame([("a note",)], "value string").coalesce(1).write.text(f"{inbox}/notes")
    staging_dir = f"{scratch}/staging"
    status = landing.load_landing_files(spark, inbox, staging_dir, mode="append").collect()
    accepted = [r for r in status if r.accepted]
    assert len(status) == 3 and len(accepted) == 2
    assert all(r.rows == 0 for r in status if not r.accepted)
    loaded = spark.read.parquet(staging_dir)
    assert as_bag(loaded) == sorted(as_bag(sample) * 2)
    landing.load_landing_files(spark, inbox, staging_dir, mode="replace")
    assert spark.read.parquet(staging_dir).count() == 2 * sample.count()


def test_values_keep_spaces_and_line_breaks(spark, data_root, scratch):
    sample, days = staging_sample(spark, data_root)
    changed = sample.where(F.col("game_date") == days[0]).limit(5).withColumn("des", F.lit(' padded, "quoted"\nsecond line '))
    day = dt.date.fromisoformat(days[0])
    written = landing.write_daily_csv(changed, scratch, day - dt.timedelta(days=1), day).collect()
    assert [(r.game_date, r.rows) for r in written] == [(day, 5)]
    rows, _, status = landing.read_landing_files(spark, landing.csv_files(spark, scratch))
    assert as_bag(rows) == as_bag(changed)
    assert [r.rows for r in status.collect()] == [5]
    # a day without rows is not reported again
    assert landing.write_daily_csv(changed.limit(0), scratch, day - dt.timedelta(days=1), day).collect() == []


def test_empty_files_and_names_with_spaces_are_reported(spark, data_root, scratch, tmp_path):
    sample, _ = staging_sample(spark, data_root)
    sample.coalesce(1).write.options(**landing.CSV_OPTIONS).csv(f"{scratch}/made")
    made = landing.csv_files(spark, f"{scratch}/made")[0].removeprefix("file:")
    (tmp_path / "day one+%.csv").write_bytes(open(made, "rb").read())
    (tmp_path / "empty.csv").touch()
    status = landing.load_landing_files(spark, str(tmp_path), f"{scratch}/staging").collect()
    assert {r.file.rpartition("/")[2]: (r.rows, r.accepted) for r in status} == {
        "day one+%.csv": (sample.count(), True), "empty.csv": (0, False)}


def test_a_file_filled_after_its_first_sighting_is_loaded(spark, data_root, scratch, tmp_path):
    from pitchlake.streaming.landing import consume_landing_files

    sample, _ = staging_sample(spark, data_root)
    sample.coalesce(1).write.options(**landing.CSV_OPTIONS).csv(f"{scratch}/made")
    content = open(landing.csv_files(spark, f"{scratch}/made")[0].removeprefix("file:"), "rb").read()
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "other.csv").write_bytes(content)
    folders = (str(inbox), f"{scratch}/staging", str(tmp_path / "archive"), f"{scratch}/work")
    with open(inbox / "slow.csv", "wb") as writer:
        first = {r.file.rpartition("/")[2]: (r.rows, r.removed) for r in consume_landing_files(spark, *folders).collect()}
        assert first == {"other.csv": (sample.count(), True), "slow.csv": (0, True)}
        writer.write(content)
    second = {r.file.removeprefix(f"file:{inbox}/"): r.rows for r in consume_landing_files(spark, *folders).collect()}
    assert second == {"other.csv": sample.count(), "slow.csv": 0, "filled/slow.csv": sample.count()}
    assert landing.read_staging(spark, folders[1]).count() == 2 * sample.count()


def test_only_valid_dates_get_a_file(spark, data_root, scratch):
    """The three malformed dates are made up for the test."""
    sample, _ = staging_sample(spark, data_root)
    dates = ["2016-02-30", "2016-5-1", "2016/05/01", "NaN", None, "2016-05-01"]
    rows = sample.limit(1).drop("game_date").crossJoin(spark.createDataFrame([(d,) for d in dates], "game_date string"))
    written = landing.write_daily_csv(rows, scratch, dt.date(2016, 1, 1), dt.date(2016, 12, 31)).collect()
    assert [(r.game_date, r.rows) for r in written] == [(dt.date(2016, 5, 1), 1)]
    assert len(landing.csv_files(spark, scratch)) == 1


def test_rows_that_do_not_fit_their_header_are_set_aside(spark, scratch, tmp_path):
    """File contents are made up for the test: commas, quotes and line breaks within quotes don't separate fields."""
    header, n = ",".join(RAW_COLUMNS), len(RAW_COLUMNS)
    good = ",".join(['"a, ""b""\nc"', *["1"] * (n - 2), ""])
    short, long, quoted = ",".join(["2"] * (n - 5)), ",".join(["3"] * (n + 2)), ",".join(['"x,y\nz"', *["4"] * n])
    (tmp_path / "mixed.csv").write_text("\n".join([header, good, short, good, long, quoted, short]) + "\n")
    (tmp_path / "reversed.csv").write_text("\n".join([",".join(reversed(RAW_COLUMNS)), ",".join(map(str, range(n))), "one"]) + "\n")
    status = landing.load_landing_files(spark, str(tmp_path), f"{scratch}/staging").collect()
    name = lambda r: r.file.rpartition("/")[2]
    assert {name(r): (r.rows, r.accepted, r.too_short, r.too_long) for r in status} == {"mixed.csv": (6, True, 2, 2), "reversed.csv": (2, True, 1, 0)}
    staged = landing.read_staging(spark, f"{scratch}/staging").collect()
    assert sorted((r[RAW_COLUMNS[0]], r[RAW_COLUMNS[1]], r[RAW_COLUMNS[-1]]) for r in staged if r[-1] is None) == [('a, "b"\nc', "1", None)] * 2
    assert [(r[RAW_COLUMNS[0]], r[RAW_COLUMNS[-1]]) for r in staged if r[-1] is not None] == [(str(n - 1), "0")]
    rejects = spark.read.parquet(f"{scratch}/staging-rejects").collect()
    assert sorted((name(r), r.fields, r.text) for r in rejects) == sorted(
        [("mixed.csv", n - 5, short)] * 2 + [("mixed.csv", n + 2, long), ("mixed.csv", n + 1, quoted), ("reversed.csv", 1, "one")])


def test_the_stream_loads_files_filled_after_their_first_sighting(spark, data_root, scratch, tmp_path):
    from pitchlake.streaming.landing import stream_ingest_landing_files

    sample, _ = staging_sample(spark, data_root)
    sample.coalesce(1).write.options(**landing.CSV_OPTIONS).csv(f"{scratch}/made")
    content = open(landing.csv_files(spark, f"{scratch}/made")[0].removeprefix("file:"), "rb").read()
    folders = (str(tmp_path), f"{scratch}/staging", f"{scratch}/work")
    seen = lambda: {r.file.rpartition("/")[2]: r.rows for r in stream_ingest_landing_files(spark, *folders).collect()}
    (tmp_path / "slow.csv").touch()
    assert seen() == {"slow.csv": 0}
    (tmp_path / "first.csv").write_bytes(content)
    assert seen() == {"slow.csv": 0, "first.csv": sample.count()}
    (tmp_path / "slow.csv").write_bytes(content)
    for _ in range(2):
        assert seen() == {"slow.csv": sample.count(), "first.csv": sample.count()}
    (tmp_path / "slower.csv").touch()
    assert seen()["slower.csv"] == 0
    for late in ("slower.csv", "last.csv"):
        (tmp_path / late).write_bytes(content)
    assert set(seen().values()) == {sample.count()}
    assert landing.read_staging(spark, folders[1]).count() == 4 * sample.count()


def test_days_are_gathered_as_lines(spark, data_root):
    raw = read_table(spark, f"{data_root}/sf0.01", "raw_pitches").withColumn("day", F.to_date("game_date"))
    plan = landing.gather_days(raw)._jdf.queryExecution().executedPlan()
    while "Exchange" not in plan.nodeName():
        plan = plan.children().apply(0) if plan.children().size() else plan.inputPlan()
    assert plan.output().size() == 2  # the day and a line, not 82 texts


def test_daily_files_keep_odd_texts(spark, scratch):
    # Texts made up for the test: all that CSV could mistake for something else.
    odd = [None, "", "NaN", '"', '""', "a,b", " padded ", "\t", "#", "\\", '\\"', "x\ny", "x\r\ny", "\r", "é ", "'", "null"]
    rows = [tuple("2020-04-01" if c == "game_date" else odd[(i + k) % len(odd)] for k, c in enumerate(RAW_COLUMNS)) for i in range(len(odd))]
    raw = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in RAW_COLUMNS))
    day = dt.date(2020, 4, 1)
    assert landing.write_daily_csv(raw, scratch, day - dt.timedelta(days=1), day).first()["rows"] == len(rows)
    stored = spark.read.options(**LINE_READ_OPTIONS, header="true").schema(raw.schema).csv(landing.csv_files(spark, scratch))
    assert as_bag(stored) == as_bag(raw)


def test_each_day_is_gathered_as_the_text_of_its_file(spark, data_root):
    sample, days = staging_sample(spark, data_root)
    gathered = landing.gather_days(sample.withColumn("day", F.to_date("game_date"))).collect()
    firsts = {r["day"].isoformat(): r["line"] for r in reversed(gathered)}
    assert firsts == {day: ",".join(RAW_COLUMNS) for day in days}
    assert len(gathered) == sample.count() + len(days)


def test_rows_go_to_staging_once_with_their_file(spark, data_root, scratch):
    sample, days = staging_sample(spark, data_root)
    first = dt.date.fromisoformat(days[0]) - dt.timedelta(days=1)
    landing.write_daily_csv(sample, f"{scratch}/inbox", first, dt.date.fromisoformat(days[-1]))
    for load in (1, 2):
        status = landing.load_landing_files(spark, f"{scratch}/inbox", f"{scratch}/staging").collect()
        staged = {r["file"]: r["count"] for r in spark.read.parquet(f"{scratch}/staging").groupBy("file").count().collect()}
        # an earlier load of the same files doesn't count for a later one
        assert staged == {r["file"]: load * r["rows"] for r in status} and sum(r["rows"] for r in status) == sample.count()
