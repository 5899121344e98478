"""Data-quality checks that return violations instead of rejecting a load.

Parquet tables have no constraints, so keys, NOT NULL and foreign keys are
checked by queries. Each check returns rows of
(table_name, check_name, column_name, violations) only for failures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VIOLATION_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("violations", T.LongType()),
])


def _stack(df: DataFrame, table: str, check: str, labels: Sequence[str]) -> DataFrame:
    """Turn a one-row frame of counts (columns c0..cn) into failing check rows."""
    pairs = ", ".join(f"'{label}', c{i}" for i, label in enumerate(labels))
    return df.selectExpr(
        f"'{table}' AS table_name", f"'{check}' AS check_name",
        f"stack({len(labels)}, {pairs}) AS (column_name, violations)",
    ).where(F.col("violations") > 0).select(
        "table_name", "check_name", "column_name", F.col("violations").cast("long").alias("violations")
    )


def check_not_null(df: DataFrame, table: str, cols: Sequence[str]) -> DataFrame:
    """Rows with a NULL in each required column, one scan for all columns."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(cols)])
    return _stack(counts, table, "not_null", cols)


def check_unique(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Number of key values that occur more than once (a composite key is comma-joined)."""
    repeated = df.groupBy(*keys).count().where(F.col("count") > 1)
    counts = repeated.agg(F.count(F.lit(1)).alias("c0"))
    return _stack(counts, table, "unique", [",".join(keys)])


def check_foreign_key(child: DataFrame, table: str, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows whose non-NULL `col` has no parent; a NULL child passes.

    Child rows are first counted per key value (combined map-side), so only
    one row per distinct key meets the parent keys in the anti-join.
    """
    parents = parent.select(F.col(parent_col).alias(col)).distinct()
    per_key = child.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_rows"))
    orphans = per_key.join(parents, col, "left_anti")
    counts = orphans.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("c0"))
    return _stack(counts, table, "foreign_key", [col])


def check_unique_per_group(df: DataFrame, group: str, keys: list[str]) -> DataFrame:
    """check_unique of `keys` for every value of `group` at once; the group value names the table."""
    repeated = df.groupBy(group, *keys).count().where(F.col("count") > 1)
    per_group = repeated.groupBy(group).agg(F.count(F.lit(1)).alias("violations"))
    return per_group.select(
        F.col(group).alias("table_name"), F.lit("unique").alias("check_name"),
        F.lit(",".join(keys)).alias("column_name"), F.col("violations").cast("long").alias("violations"),
    )


def union_checks(spark: SparkSession, checks: Sequence[DataFrame]) -> DataFrame:
    out = spark.createDataFrame([], VIOLATION_SCHEMA)
    for c in checks:
        out = out.unionByName(c)
    return out


def check_foreign_keys(child: DataFrame, table: str, references: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """check_foreign_key for several integer columns of one child table in one pass.

    The child's key columns are stacked into (column, value) pairs and counted
    per pair in one aggregation; one anti-join against the union of all
    parent keys then finds the orphans. `references` holds
    (child column, parent table, parent column).
    """
    pairs = ", ".join(f"'{col}', CAST(`{col}` AS BIGINT)" for col, _, _ in references)
    per_value = (
        child.selectExpr(f"stack({len(references)}, {pairs}) AS (column_name, value)")
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    parents = None
    for col, parent, parent_col in references:
        keys = parent.select(F.lit(col).alias("column_name"), F.col(parent_col).cast("long").alias("value"))
        parents = keys if parents is None else parents.unionByName(keys)
    orphans = per_value.join(parents.distinct(), ["column_name", "value"], "left_anti")
    return orphans.groupBy("column_name").agg(F.sum("_rows").cast("long").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit("foreign_key").alias("check_name"), "column_name", "violations"
    )
