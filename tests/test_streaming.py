"""Streams equal their batch results across stops, restarts and out-of-order arrival."""

import datetime as dt
import os

from pyspark.sql import functions as F

from pitchlake.plans import staging
from pitchlake.sources import landing
from pitchlake.sources.tables import read_table
from pitchlake.streaming import landing as landing_stream


def bag(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_ingest_restart_loads_each_file_once_and_consume_archives(spark, data_root, scratch):
    raw = read_table(spark, f"{data_root}/sf0.001", "raw_pitches")
    inbox, staging_dir, archive = f"{scratch}/inbox", f"{scratch}/staging", f"{scratch}/archive"
    landing.write_daily_csv(raw, f"{inbox}/late", dt.date(2015, 12, 31), dt.date(2023, 11, 25))
    # Made up for the test: a zero-byte file and a header-only file.
    raw.limit(0).coalesce(1).write.options(**landing.CSV_OPTIONS).csv(f"{inbox}/header_only")
    jvm = spark.sparkContext._jvm
    zero = jvm.org.apache.hadoop.fs.Path(f"{inbox}/empty/zero_bytes.csv")
    zero.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(zero).close()
    first = landing_stream.consume_landing_files(spark, inbox, staging_dir, archive, f"{scratch}/work")
    landing.write_daily_csv(raw, f"{inbox}/early", dt.date(2008, 3, 24), dt.date(2015, 12, 31))
    log = landing_stream.consume_landing_files(spark, inbox, staging_dir, archive, f"{scratch}/work").collect()
    assert first.count() >= 1
    in_range = raw.where((F.col("game_date") > "2008-03-24") & (F.col("game_date") <= "2023-11-25"))
    assert sorted(map(tuple, landing.read_staging(spark, staging_dir).collect()), key=str) == \
        sorted(map(tuple, in_range.collect()), key=str)
    assert all(r.removed for r in log)
    assert any(r.file.endswith("zero_bytes.csv") and r.rows == 0 for r in log)
    assert landing.csv_files(spark, inbox) == []
    assert not zero.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(zero)
    assert sum(r.rows for r in log) == in_range.count()


def test_polling_ingest_picks_up_files_landed_while_running(spark, data_root, scratch):
    raw = read_table(spark, f"{data_root}/sf0.001", "raw_pitches")
    inbox, staging_dir = f"{scratch}/inbox", f"{scratch}/staging"
    landing.write_daily_csv(raw, f"{inbox}/first", dt.date(2008, 3, 24), dt.date(2012, 12, 31))
    q = landing_stream.start_landing_ingest(
        spark, inbox, staging_dir, f"{scratch}/log", f"{scratch}/ck", available_now=False
    )
    try:
        q.processAllAvailable()
        landing.write_daily_csv(raw, f"{inbox}/second", dt.date(2012, 12, 31), dt.date(2023, 11, 25))
        q.processAllAvailable()
    finally:
        q.stop()
    in_range = raw.where((F.col("game_date") > "2008-03-24") & (F.col("game_date") <= "2023-11-25"))
    assert sorted(map(tuple, landing.read_staging(spark, staging_dir).collect()), key=str) == \
        sorted(map(tuple, in_range.collect()), key=str)


def test_ingest_lists_every_file(spark, data_root, scratch, tmp_path):
    from pitchlake.schemas import RAW_COLUMNS
    from pitchlake.streaming.landing import stream_ingest_landing_files

    (tmp_path / "header only.csv").write_text(",".join(RAW_COLUMNS) + "\n")
    (tmp_path / "zero.csv").touch()
    (tmp_path / "one row.csv").write_text(",".join(RAW_COLUMNS) + "\n" + ",".join("x" for _ in RAW_COLUMNS) + "\n")
    found = stream_ingest_landing_files(spark, str(tmp_path), f"{scratch}/staging", f"{scratch}/work").collect()
    assert {r.file.rpartition("/")[2]: r.rows for r in found} == {"header only.csv": 0, "zero.csv": 0, "one row.csv": 1}


def test_files_move_to_the_archive_together(spark, tmp_path):
    inbox, archive = tmp_path / "inbox", tmp_path / "archive"
    paths = [f"{inbox}/day={n}/rows.csv" for n in range(40)]
    for path in paths[:-1]:
        os.makedirs(os.path.dirname(path))
        open(path, "w").close()
    mover = landing_stream._Archive(spark, str(inbox), str(archive))
    assert mover.move_all(paths) == [(path, path != paths[-1]) for path in paths]
    assert [p.removeprefix("file:") for p in mover.current_paths(paths)] == [p.replace("/inbox/", "/archive/") for p in paths[:-1]] + paths[-1:]
