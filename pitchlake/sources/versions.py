"""A small table that is republished whole, and that readers always find complete.

Each version is written to a folder of its own below the table's. Spark marks
a folder as complete when its last file is there, and readers open the newest
complete one, so neither a write in progress nor one that was cut short is
ever seen.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

VERSIONS_KEPT = 5


def _file_system(spark: SparkSession, folder: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return path, path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


class PublishedTable:
    """Writes versions of the table at `folder`.

    Of the versions that this object wrote, the newest few stay for readers that
    are still at work on them. Versions of earlier runs are left alone.
    """

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")
        self._written: list[str] = []

    def publish(self, rows: DataFrame, version: int) -> None:
        """Write a version; of two with the same number, readers get either, so they must hold the same rows."""
        target = f"{self.folder}/version-{version:012d}-{uuid.uuid4().hex}"
        rows.write.parquet(target)
        self._written.append(target)
        path, fs = _file_system(rows.sparkSession, self.folder)
        while len(self._written) > VERSIONS_KEPT:
            fs.delete(path(self._written.pop(0)), True)


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """The newest complete version of the table at `folder`."""
    path, fs = _file_system(spark, folder)
    listed = fs.listStatus(path(folder)) if fs.exists(path(folder)) else []
    versions = sorted((str(f.getPath()) for f in listed if f.isDirectory()), reverse=True)
    for version in versions:
        if fs.exists(path(f"{version}/_SUCCESS")):
            return spark.read.parquet(version)
    raise FileNotFoundError(f"no complete version at {folder}")
