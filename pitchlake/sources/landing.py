"""Daily landing files: headed CSV files of staged pitches, one per day.

`write_daily_csv` lands staged rows as one file per day; `read_landing_files`
and `load_landing_files` load a folder of them back into the all-text staging
table. Files are matched to staging by header name: a file whose header is
not exactly the staging column set is rejected as a whole, and a file with
reordered columns is read in its own order, so values never shift columns.
Single rows with too few or too many fields go to a table of rejects.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pitchlake.functions.cleaning import parse_iso_date
from pitchlake.functions.csvtext import csv_fields
from pitchlake.operators.relational import materialize
from pitchlake.schemas import RAW_COLUMNS
from pitchlake.sources.csv_folder import CSV_OPTIONS, LINE_OPTIONS, MISFIT, file_headers, list_csv_files, list_files, read_files_with_header


def write_daily_csv(raw: DataFrame, out_dir: str, after: dt.date, through: dt.date) -> DataFrame:
    """Write staged rows of each day in (after, through] as one headed CSV file per non-empty day.

    Files land under `out_dir/day=YYYY-MM-DD/`; a rerun replaces only the
    days it writes (dynamic partition overwrite) and never appends. The day
    is a copy of game_date, so game_date stays a column inside each file. Rows
    whose game_date isn't a valid YYYY-MM-DD date belong to no day.
    Returns one row per written day: game_date, staged rows, file. A day that has
    no rows any more is not written and not returned; its earlier file stays.
    """
    spark = raw.sparkSession
    day = parse_iso_date("game_date")
    # Valid dates order like their texts, by which Parquet can skip rows of other days.
    near = raw.where((F.col("game_date") > after.isoformat()) & (F.col("game_date") <= through.isoformat()))
    days = near.where((day > F.lit(after)) & (day <= F.lit(through))).withColumn("day", day)
    writer = gather_days(days).write.mode("overwrite").partitionBy("day")
    writer.option("partitionOverwriteMode", "dynamic").text(out_dir)
    files = [(path.rpartition("/day=")[2].partition("/")[0], path) for path in _name_as_csv(spark, out_dir)]
    rows = days.groupBy("day").agg(F.count(F.lit(1)).alias("rows"))
    written = spark.createDataFrame(files, "day string, file string").withColumn("day", F.to_date("day"))
    return rows.join(written, "day").select(F.col("day").alias("game_date"), "rows", "file")


def gather_days(rows: DataFrame) -> DataFrame:
    """The lines of each day's CSV file, its header first: (day, line), each day in one partition.

    Rows become lines before they are shuffled. That takes less than half the room of 82 separate texts, and the
    lines are what is written.
    """
    header = F.lit(",".join(RAW_COLUMNS))
    line = F.to_csv(F.struct(*[F.col(f"`{c}`") for c in RAW_COLUMNS]), LINE_OPTIONS).alias("line")
    lines = rows.select("day", line).unionByName(rows.select("day").distinct().select("day", header.alias("line")))
    return lines.repartition("day").sortWithinPartitions("day", F.col("line") != header)


def _name_as_csv(spark: SparkSession, folder: str) -> list[str]:
    """Give the text files that Spark has written for days the ending .csv; returns the folder's CSV files."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def rename(name: str) -> None:
        if not fs.rename(path(name), path(name.removesuffix(".txt") + ".csv")):
            raise OSError(f"cannot rename {name}")

    with ThreadPoolExecutor(16) as pool:
        list(pool.map(rename, [name for name, _ in list_files(spark, folder) if re.search(r"/day=[^/]+/part-[^/]+\.txt$", name)]))
    return list_csv_files(spark, folder)


def _parse(spark: SparkSession, paths: list[str]) -> tuple[DataFrame, set[str]]:
    """The rows of all files with a staging header, with their `file` and `MISFIT`; and those files."""
    orders: dict[tuple[str, ...], list[str]] = {}
    for path, header in file_headers(spark, paths).items():
        if sorted(header) == sorted(RAW_COLUMNS):
            orders.setdefault(header, []).append(path)
    parsed = spark.createDataFrame([], ", ".join(f"`{c}` string" for c in (*RAW_COLUMNS, MISFIT, "file")))
    for header, members in orders.items():
        parsed = parsed.unionByName(read_files_with_header(spark, members, header))
    return parsed, {path for members in orders.values() for path in members}


def _rejects(parsed: DataFrame) -> DataFrame:
    misfits = parsed.where(F.col(MISFIT).isNotNull())
    return misfits.select("file", F.size(csv_fields(F.col(MISFIT))).alias("fields"), F.col(MISFIT).alias("text"))


def _status(spark: SparkSession, paths: list[str], accepted: set[str], rows: DataFrame, rejects: DataFrame) -> DataFrame:
    """One row per file: file, rows (all data rows read), accepted, too_short and too_long."""
    listed = spark.createDataFrame([(p, p in accepted) for p in paths], "file string, accepted boolean")
    fitting = rows.groupBy("file").agg(F.count("*").alias("fitting"))
    misfits = rejects.groupBy("file").agg(
        F.count_if(F.col("fields") < len(RAW_COLUMNS)).alias("too_short"), F.count_if(F.col("fields") > len(RAW_COLUMNS)).alias("too_long"),
        F.count("*").alias("misfits"))
    count = lambda name: F.coalesce(name, F.lit(0).cast("long"))
    return listed.join(fitting, "file", "left").join(misfits, "file", "left").select(
        "file", (count("fitting") + count("misfits")).alias("rows"), "accepted",
        count("too_short").alias("too_short"), count("too_long").alias("too_long"))


def read_landing_files(spark: SparkSession, paths: list[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read landing CSV files as staging text; each file is parsed once and the result stored.

    Returns (rows, rejects, status). `rows` are staging rows with their `file`. `rejects`
    are rows that don't have a field for each column: file, their number of fields and
    their text. `status` has one row per file: file, rows (all data rows read), accepted,
    too_short and too_long. Files whose header is not exactly the staging column set
    are not accepted and load nothing.
    """
    parsed, accepted = _parse(spark, paths)
    parsed = materialize(parsed)
    rows, rejects = parsed.where(F.col(MISFIT).isNull()).drop(MISFIT), _rejects(parsed)
    return rows, rejects, _status(spark, paths, accepted, rows, rejects)


def store_landing_files(spark: SparkSession, paths: list[str], staging_dir: str, rejects_dir: str, mode: str, rejects_mode: str = "append") -> DataFrame:
    """Write the files' rows to staging and their misfits to the rejects; returns the status as `read_landing_files` does.

    Rows go from the files straight to staging, with their `file` and a `load` that tells this call's rows from others.
    Staging is compressed with zstd, which takes a quarter less room for its 82 texts than Spark's default.
    Only if some row doesn't fit its header are the files read once more, for the rejects.
    """
    parsed, accepted = _parse(spark, paths)
    load, seen = uuid.uuid4().hex, Observation()
    watched = parsed.observe(seen, F.count_if(F.col(MISFIT).isNotNull()).alias("misfits"))
    watched.where(F.col(MISFIT).isNull()).drop(MISFIT).withColumn("load", F.lit(load)).write.mode(mode).parquet(staging_dir, compression="zstd")
    # Spark reads the text of misfits only together with a column of the file.
    misfits = parsed.select(f"`{RAW_COLUMNS[0]}`", MISFIT, "file").where(F.col(MISFIT).isNotNull())
    rejects = _rejects(materialize(misfits if seen.get["misfits"] else misfits.limit(0)))
    rejects.write.mode(rejects_mode).parquet(rejects_dir)
    rows = spark.read.schema("file string, load string").parquet(staging_dir).where(F.col("load") == load)
    return _status(spark, paths, accepted, rows, rejects)


def csv_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the *.csv files in a folder and its subfolders."""
    return list_csv_files(spark, folder)


def load_landing_files(spark: SparkSession, folder: str, staging_dir: str, mode: str = "append", rejects_dir: str | None = None) -> DataFrame:
    """Load every *.csv file of `folder` into the staging table at `staging_dir`.

    mode 'append' keeps earlier staging rows; 'replace' empties staging first
    (the table is rewritten with only this load). Rows are appended as they
    are, repeats kept. Rows with too few or too many fields are appended to the
    table at `rejects_dir` (by default `<staging_dir>-rejects`) with their file and text.
    Returns the files' status, see `read_landing_files`.
    """
    if mode not in ("append", "replace"):
        raise ValueError("mode must be 'append' or 'replace'")
    write_mode = "append" if mode == "append" else "overwrite"
    return store_landing_files(spark, csv_files(spark, folder), staging_dir, rejects_dir or rejects_path(staging_dir), write_mode)


def rejects_path(staging_dir: str) -> str:
    """Where rejected rows go unless told otherwise."""
    return f"{staging_dir.rstrip('/')}-rejects"


def read_staging(spark: SparkSession, staging_dir: str) -> DataFrame:
    """The staging table written by the loaders and streams, as its 82 text columns.

    Stream batches are stored as `batch=<id>` folders; the batch number is a
    storage detail and is not part of the staged rows.
    """
    return spark.read.parquet(staging_dir).select(*[F.col(f"`{c}`") for c in RAW_COLUMNS])
