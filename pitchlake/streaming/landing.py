"""Streaming ingest of daily landing files into staging, exactly once per file.

The file stream lists new *.csv files (the `binaryFile` listing sees zero-byte
files too, and never reads file contents); each micro-batch loads its files
with the batch loader and writes them to `staging_dir/batch=<id>`, replacing
that folder if the batch is replayed after a failure. The checkpoint records
which files were seen, so a restart neither repeats nor skips a file. No
watermark is used: a late day is appended like any other.

A file's writer may create it first and fill it later. The file stream remembers
paths and never delivers such a file. So without an archive folder, a batch
loads every file of the inbox that has content and isn't in the log yet, and
files delivered later are passed over if they are.

With an archive folder, each batch's files are moved there after their rows
are written; a file left behind by a stop between the commit and the move is
never loaded again. Spark's file scans skip zero-byte files, so those are
found by listing the inbox and moved to the archive's `zero_byte` folder without
loading. One that has content later, as its writer had only created it, goes
back to the inbox's `filled` folder, a path the stream hasn't seen, and is loaded.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pitchlake.operators.relational import materialize
from pitchlake.sources.csv_folder import list_csv_files, list_files
from pitchlake.sources.landing import rejects_path, store_landing_files
from pitchlake.sources.tables import read_or_empty

IDLE_POLL = "5 seconds"
MAX_FILES_PER_BATCH = 1000
ZERO_BYTE = "zero_byte/"
FILLED = "filled/"
# Files looked up or moved at a time; each takes several calls to the file system, which mostly wait.
FILE_CALLS = 16

# The fixed schema of the binaryFile source; only `path` is ever read.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

LOG_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("archived", T.BooleanType()),
])


class _Archive:
    """Where an inbox file goes in the archive folder (its path below the inbox is kept)."""

    def __init__(self, spark: SparkSession, inbox: str, archive_dir: str):
        self._spark = spark
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        root = self._path(inbox)
        self._fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._prefix = self._fs.makeQualified(root).toString().rstrip("/") + "/"
        self._archive = archive_dir.rstrip("/")

    def target(self, path: str, folder: str = ""):
        src = self._path(path)
        qualified = self._fs.makeQualified(src).toString()
        relative = qualified[len(self._prefix):] if qualified.startswith(self._prefix) else src.getName()
        return self._path(f"{self._archive}/{folder}{relative}")

    def current_paths(self, paths: list[str]) -> list[str]:
        """Where each file is now, in the order of `paths`."""
        with ThreadPoolExecutor(FILE_CALLS) as pool:
            return list(pool.map(self.current, paths))

    def move_all(self, paths: list[str], folder: str = "") -> list[tuple[str, bool]]:
        """Move all files to the archive; returns each path and whether its file is there."""
        with ThreadPoolExecutor(FILE_CALLS) as pool:
            return list(zip(paths, pool.map(lambda path: self.move(path, folder), paths)))

    def current(self, path: str) -> str:
        """The file's present location: the inbox, or the archive when a replayed batch already moved it."""
        if self._fs.exists(self._path(path)):
            return path
        target = self.target(path)
        return self._fs.makeQualified(target).toString() if self._fs.exists(target) else path

    def empty_csv_files(self) -> list[str]:
        """Zero-byte *.csv files under the inbox; Spark's file scans never deliver them."""
        return [path for path, size in list_files(self._spark, self._prefix) if size == 0 and path.endswith(".csv")]

    def return_grown_files(self) -> None:
        """Move archived zero-byte files that have content by now back to the inbox, below `filled`.

        The stream remembers paths, so it would pass over the old one.
        """
        root = self._path(f"{self._archive}/{ZERO_BYTE}")
        if not self._fs.exists(root):
            return
        prefix = self._fs.makeQualified(root).toString().rstrip("/") + "/"
        for path, size in list_files(self._spark, prefix):
            back = self._path(self._prefix + FILLED + path[len(prefix):])
            if size > 0 and not self._fs.exists(back):
                self._fs.mkdirs(back.getParent())
                self._fs.rename(self._path(path), back)

    def move(self, path: str, folder: str = "") -> bool:
        src, target = self._path(path), self.target(path, folder)
        if not self._fs.exists(src):
            return bool(self._fs.exists(target))
        self._fs.mkdirs(target.getParent())
        return bool(self._fs.rename(src, target))


def start_landing_ingest(
    spark: SparkSession,
    inbox: str,
    staging_dir: str,
    log_dir: str,
    checkpoint: str,
    archive_dir: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream; with `available_now` it stops once the inbox is drained.

    Otherwise it keeps running and polls the inbox every 5 seconds when idle.
    Each batch also writes its per-file log (file, rows loaded, accepted, archived)
    to `log_dir/batch=<id>`, and rows with too few or too many fields to `batch=<id>`
    of the rejects table beside staging.
    """
    listing = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", "*.csv")
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", MAX_FILES_PER_BATCH)
        .load(inbox)
        .select("path")
    )

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # File names of this micro-batch, not their contents.
        if archive_dir is None:
            load_files(session, outstanding_files(session, inbox, log_dir, batch_id), staging_dir, log_dir, batch_id)
        else:
            load_files(session, [r["path"] for r in batch.collect()], staging_dir, log_dir, batch_id, _Archive(session, inbox, archive_dir))

    writer = listing.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=IDLE_POLL)
    return writer.start()


def outstanding_files(spark: SparkSession, inbox: str, log_dir: str, batch_id: int) -> list[str]:
    """Files of the inbox with content that no other batch has logged. A replayed batch finds its own files again."""
    logged = read_or_empty(spark, log_dir, "file string, batch int").where(F.col("batch") != batch_id)
    landed = spark.createDataFrame([(path,) for path in list_csv_files(spark, inbox, empty=False)], "file string")
    return [r["file"] for r in landed.join(logged, "file", "left_anti").collect()]


def load_files(spark: SparkSession, paths: list[str], staging_dir: str, log_dir: str, batch_id: int, archive: _Archive | None = None) -> None:
    """Write the files' rows, rejects and log as one batch, replacing what an earlier attempt at it wrote."""
    if not paths:
        return
    located = dict(zip(archive.current_paths(paths) if archive else paths, paths))
    status = store_landing_files(
        spark, list(located), f"{staging_dir}/batch={batch_id}", f"{rejects_path(staging_dir)}/batch={batch_id}", "overwrite", "overwrite")
    # Store the status before any file moves away from the inbox.
    names = spark.createDataFrame(list(located.items()), "file string, _inbox_file string")
    loaded = F.col("rows") - F.col("too_short") - F.col("too_long")
    log = materialize(status.join(names, "file").select(F.col("_inbox_file").alias("file"), loaded.alias("rows"), "accepted"))
    if archive is not None:
        flags = spark.createDataFrame(archive.move_all(paths), "file string, archived boolean")
        log = log.join(flags, "file", "left").select(*LOG_SCHEMA.fieldNames()).unionByName(sweep_empty_files(spark, archive))
    else:
        log = log.withColumn("archived", F.lit(False))
    log.select(*LOG_SCHEMA.fieldNames()).write.mode("overwrite").parquet(f"{log_dir}/batch={batch_id}")


def sweep_empty_files(spark: SparkSession, archive: _Archive) -> DataFrame:
    """Move zero-byte *.csv files of the inbox to the archive; log rows (file, 0, false, moved).

    Those moved earlier that have been filled since go back to the inbox first.
    """
    archive.return_grown_files()
    moved = [(path, 0, False, done) for path, done in archive.move_all(archive.empty_csv_files(), ZERO_BYTE)]
    return spark.createDataFrame(moved, LOG_SCHEMA)


def ingest_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """All per-file log rows written so far (the last write of a replayed batch wins)."""
    return read_or_empty(spark, log_dir, "file string, rows bigint, accepted boolean, archived boolean")


def stream_ingest_landing_files(spark: SparkSession, inbox: str, staging_dir: str, work_dir: str) -> DataFrame:
    """Drain the inbox into staging; returns (file, rows) for every *.csv file that arrived, 0 for those without rows."""
    q = start_landing_ingest(spark, inbox, staging_dir, f"{work_dir}/log", f"{work_dir}/checkpoint")
    q.awaitTermination()
    # Files that were filled while no new one arrived, so that no batch ran. Stream batches are numbered from 0, these from -1
    # down; a load that was cut short isn't logged, so the next one takes its number and replaces it.
    first = read_or_empty(spark, f"{work_dir}/log", "batch int").agg(F.least(F.min("batch"), F.lit(0))).first()[0]
    load_files(spark, outstanding_files(spark, inbox, f"{work_dir}/log", first - 1), staging_dir, f"{work_dir}/log", first - 1)
    log = ingest_log(spark, f"{work_dir}/log")
    loaded = log.groupBy("file").agg(F.sum("rows").cast("long").alias("rows"))
    arrived = spark.createDataFrame([(path,) for path in list_csv_files(spark, inbox)], "file string")
    return arrived.join(loaded, "file", "full").select("file", F.coalesce("rows", F.lit(0).cast("long")).alias("rows"))


def consume_landing_files(
    spark: SparkSession, inbox: str, staging_dir: str, archive_dir: str, work_dir: str
) -> DataFrame:
    """Drain the inbox into staging and move every consumed file (also empty ones) to the archive.

    Returns one row per file seen: file, rows loaded, removed.
    """
    _Archive(spark, inbox, archive_dir).return_grown_files()
    q = start_landing_ingest(spark, inbox, staging_dir, f"{work_dir}/log", f"{work_dir}/checkpoint", archive_dir)
    q.awaitTermination()
    # Empty files can remain when no batch ran after they landed.
    swept = sweep_empty_files(spark, _Archive(spark, inbox, archive_dir))
    swept.write.mode("append").parquet(f"{work_dir}/empty_files")
    log = ingest_log(spark, f"{work_dir}/log").unionByName(spark.read.schema(LOG_SCHEMA).parquet(f"{work_dir}/empty_files"))
    return log.groupBy("file").agg(
        F.sum("rows").cast("long").alias("rows"), F.bool_or("archived").alias("removed")
    )
