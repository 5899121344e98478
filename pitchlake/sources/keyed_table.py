"""A stored table that is updated in place of being rebuilt: an update writes only the parts it changes.

Rows are spread over parts by a hash of some of their key columns. A list of the
parts' folders is published as a small table of its own, and readers follow the
newest complete list. An update writes new folders for the parts it touches and
then a new list, so an update that is cut short changes nothing, and the files of
all other parts stay as they are. Earlier folders are left for readers still at work.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.operators.relational import materialize
from pitchlake.sources.versions import PublishedTable, read_published


class KeyedTable:
    """The table at `folder` with one row per `keys`, spread over `parts` parts by the columns `split_by`.

    Of a table that exists already, give the same keys, columns and number of parts.
    One update runs at a time.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, keys: Sequence[str], split_by: Sequence[str] | None = None, parts: int = 64):
        self.spark, self.folder, self.schema = spark, folder.rstrip("/"), schema
        self.keys, self.split_by, self.parts = list(keys), list(split_by or keys), parts

    def _part(self):
        return F.pmod(F.xxhash64(*self.split_by), F.lit(self.parts)).cast("int").alias("part")

    def _list(self) -> tuple[int, dict[int, str]]:
        """The number of the newest list, and each part's folder."""
        try:
            rows = read_published(self.spark, f"{self.folder}/parts").collect()
        except FileNotFoundError:
            return 0, {}
        return rows[0]["version"], {r["part"]: r["path"] for r in rows}

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self) -> DataFrame:
        """All rows as of now; a later update doesn't change them."""
        return self._read(sorted(self._list()[1].values()))

    def put(self, rows: DataFrame) -> list[int]:
        """Store rows in place of those with the same keys, and others beside them. Returns the parts written."""
        version, paths = self._list()
        rows = materialize(rows.select(*self.read().columns, self._part()))
        touched = sorted(r["part"] for r in rows.select("part").distinct().collect())
        if not touched:
            return []
        stored = self._read([paths[p] for p in touched if p in paths]).join(rows, self.keys, "left_anti")
        target = f"{self.folder}/rows-{uuid.uuid4().hex}"
        rows.unionByName(stored.withColumn("part", self._part())).repartition("part").write.partitionBy("part").parquet(target)
        paths |= {p: f"{target}/part={p}" for p in touched}
        listed = [(version + 1, part, path) for part, path in sorted(paths.items())]
        PublishedTable(f"{self.folder}/parts").publish(self.spark.createDataFrame(listed, "version int, part int, path string"), version + 1)
        return touched
