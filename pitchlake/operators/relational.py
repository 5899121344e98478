"""Relational building blocks: de-duplication, keys, upserts and set checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.sources.workspace import fresh_dir


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def materialize(df: DataFrame, partition_by: str | None = None, **options: str) -> DataFrame:
    """Write a result as a Parquet table in a new folder of the shared checkpoint folder and read it back.

    This cuts the lineage like a reliable checkpoint, but computes the plan
    once (an uncached `checkpoint()` computes it twice) and stores columns
    compressed, so later scans prune columns and push filters down.
    """
    path = fresh_dir(df.sparkSession, "materialized")
    df.write.options(**options).parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.parquet(path)


def broadcast_within(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast only when the (already materialised) frame has at most `max_rows` rows."""
    return F.broadcast(df) if df.count() <= max_rows else df


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Materialise a small side and broadcast it only when its row count is within `max_rows`.

    The side is written to the shared checkpoint folder first, so counting it
    does not recompute its lineage. Above the bound the side is returned
    unhinted and the join falls back to a shuffle join.
    """
    return broadcast_within(materialize(df), max_rows)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep one whole row per key: the row with the smallest `order` tuple.

    Planned as a partial and final aggregate of `min_by`, so a hot key is
    combined map-side before the shuffle instead of landing whole in one task.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.select(*keys).distinct()
    picked = F.min_by(F.struct(*[F.col(c) for c in others]), F.struct(*_cols(order)))
    return df.groupBy(*keys).agg(picked.alias("_first")).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in others])


def any_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one whole row per key, any of its copies (a hash aggregate of `first`)."""
    return df.dropDuplicates(list(keys))


def assign_surrogate_keys(
    values: DataFrame,
    value_col: str,
    id_col: str = "id",
    existing: DataFrame | None = None,
) -> DataFrame:
    """Number new distinct values after the largest existing id, in ascending value order.

    NULL values get no id. Existing rows keep their ids. Meant for code
    dictionaries, whose size is a small domain, not a fact: the new values are
    numbered by one window after de-duplication.
    """
    new = values.select(F.col(value_col)).where(F.col(value_col).isNotNull()).distinct()
    if existing is None:
        numbered = new.withColumn(id_col, (F.row_number().over(Window.orderBy(value_col))).cast("int"))
        return numbered.select(id_col, value_col)
    new = new.join(existing.select(value_col), value_col, "left_anti")
    base = existing.select(F.coalesce(F.max(id_col), F.lit(0))).scalar()
    numbered = new.select(
        (base + F.row_number().over(Window.orderBy(value_col))).cast("int").alias(id_col), value_col
    )
    return existing.select(id_col, value_col).unionByName(numbered)


def append_rows(folder: str, rows: DataFrame, **options: str) -> int:
    """Add `rows` to the Parquet table at `folder` and return how many they are; without any, nothing is written.

    `rows` may be computed from the same table. They are stored first, so they are counted without computing them twice.
    """
    new = materialize(rows)
    added = new.count()
    if added:
        new.write.mode("append").options(**options).parquet(folder)
    return added


def insert_if_absent(folder: str, new: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> int:
    """Append to the table at `folder` the first new row per key (by `order`) whose key isn't stored; return how many.

    Stored rows always win and their files are only read, so inserting the same rows again changes nothing.
    """
    keys = list(keys)
    stored = new.sparkSession.read.parquet(folder)
    candidates = first_per_key(new, keys, order).select(*stored.columns)
    return append_rows(folder, candidates.join(stored.select(*keys), keys, "left_anti").select(*stored.columns))


def update_from(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    values: dict[str, str],
    order: Sequence[str | Column],
) -> DataFrame:
    """Overwrite `values` (target column -> source column) on matched rows; the row count never changes.

    The source is reduced to its first row per key before joining, and a
    match flag decides, so a matched NULL overwrites.
    """
    keys = list(keys)
    src_cols = list(dict.fromkeys(values.values()))
    reduced = first_per_key(source.select(*keys, *src_cols), keys, order)
    renamed = reduced.select(*keys, *[F.col(c).alias(f"_src_{c}") for c in src_cols], F.lit(True).alias("_matched"))
    joined = target.join(renamed, keys, "left")
    out = []
    for c in target.columns:
        if c in values:
            out.append(F.when(F.col("_matched"), F.col(f"_src_{values[c]}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    for c, s in values.items():
        if c not in target.columns:
            out.append(F.col(f"_src_{s}").alias(c))
    return joined.select(*out)


def anti_not_in(df: DataFrame, col: str, other: DataFrame, other_col: str) -> DataFrame:
    """Rows whose `col` is NOT IN `other.other_col`, with SQL's NULL rules.

    If the subquery is empty every row is kept; if it holds a NULL no row is
    kept; otherwise NULL probes drop and matched probes drop. The subquery is
    summarised by two scalar subqueries (any NULL, any row) instead of being
    broadcast whole.
    """
    has_null = other.select(F.coalesce(F.max(F.col(other_col).isNull().cast("int")), F.lit(0))).scalar()
    is_empty = other.select(F.count(F.lit(1)) == 0).scalar()
    probes = other.select(F.col(other_col).alias(col)).where(F.col(col).isNotNull()).distinct()
    kept = df.join(probes, col, "left_anti")
    return kept.where(is_empty | ((has_null == 0) & F.col(col).isNotNull()))


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of two frames stacked by position."""
    return a.union(b).distinct()


def key_set_difference(a: DataFrame, b: DataFrame, key: str, a_label: str, b_label: str) -> DataFrame:
    """Keys present in exactly one of two sets, with the side that holds them."""
    left = a.select(F.col(key)).where(F.col(key).isNotNull()).distinct().withColumn("_a", F.lit(True))
    right = b.select(F.col(key)).where(F.col(key).isNotNull()).distinct().withColumn("_b", F.lit(True))
    both = left.join(right, key, "full_outer")
    return both.where(F.col("_a").isNull() | F.col("_b").isNull()).select(
        F.col(key), F.when(F.col("_a"), F.lit(a_label)).otherwise(F.lit(b_label)).alias("side")
    )


def count_distinct_tuple(df: DataFrame, cols: Sequence[str], alias: str) -> DataFrame:
    """Exact number of distinct tuples; tuples with NULL fields count too."""
    return df.agg(F.count_distinct(F.struct(*_cols(cols))).alias(alias))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first `k` rows of each group, numbered from 1 in `rank_col`.

    Catalyst plans a per-partition group limit before the shuffle, so only k
    rows per group and partition cross the network.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def sort_rows(df: DataFrame, keys: Sequence[str | Column], descending: Sequence[bool] | None = None) -> DataFrame:
    """Total order by `keys`, NULLs last in both directions (a range-partitioned sort)."""
    flags = list(descending or [False] * len(keys))
    order = []
    for k, desc in zip(_cols(keys), flags):
        order.append(k.desc_nulls_last() if desc else k.asc_nulls_last())
    return df.orderBy(*order)


def preview(df: DataFrame, n: int, order: Sequence[str | Column]) -> DataFrame:
    """The first `n` rows in a stated total order (a top-n, not a full sort)."""
    return sort_rows(df, order).limit(n)
