"""Reading the stored tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table `name` stored under `data_dir` (as `<name>.parquet`)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Round-robin a scan that has fewer splits than the session has cores.

    Parquet splits by row group, so a small table can arrive in fewer tasks
    than there are cores, leaving the parse-heavy scan stage mostly idle. A
    large table has far more splits than cores and is returned unchanged, so
    this never adds a shuffle at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at `path` with the columns of `schema`; no rows if nothing has been stored there."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*T.StructType.fromDDL(schema).names)
