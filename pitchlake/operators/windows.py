"""Ordered operators: gaps to the previous row and skew-safe running positions.

`days_since_previous` and `change_since_previous` use one window per key and
suit dimension-sized tables such as games. `sequence_positions` and
`running_totals` number or accumulate rows of a fact in two phases, so a key
holding a large share of the rows never sorts whole inside one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def days_since_previous(
    df: DataFrame, key: Sequence[str], date_col: str, tiebreak: Sequence[str], out: str, default=None
) -> DataFrame:
    """Days from the key's previous row (ordered by date, then `tiebreak`); first row gets `default`."""
    w = Window.partitionBy(*key).orderBy(F.col(date_col), *[F.col(c) for c in tiebreak])
    gap = F.datediff(F.col(date_col), F.lag(date_col).over(w))
    if default is not None:
        gap = F.coalesce(gap, F.lit(default))
    return df.withColumn(out, gap.cast("int"))


def change_since_previous(
    df: DataFrame, key: Sequence[str], order: Sequence[str], value: str, out: str, default=None
) -> DataFrame:
    """Signed change of `value` from the key's previous row; first row gets `default`."""
    w = Window.partitionBy(*key).orderBy(*[F.col(c) for c in order])
    change = F.col(value) - F.lag(value).over(w)
    if default is not None:
        change = F.coalesce(change, F.lit(default))
    return df.withColumn(out, change.cast("int"))


def _exclusive_prefix(blocks: DataFrame, partition: Sequence[str], block: str, sums: Sequence[str]) -> DataFrame:
    """Per block, the totals of all earlier blocks of the same partition (0 for the first)."""
    w = Window.partitionBy(*partition).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    return blocks.select(
        *partition, block, *[F.coalesce(F.sum(c).over(w), F.lit(0)).alias(f"_before_{c}") for c in sums]
    )


def running_totals(
    df: DataFrame,
    partition: Sequence[str],
    block: str,
    order: Sequence[str],
    values: Sequence[str] = (),
    prefix: str = "prior",
    counted_from: DataFrame | None = None,
) -> DataFrame:
    """Exclusive running totals per `partition` in `order`, computed in two phases.

    `block` must be the leading column of `order` (for pitches: the game id).
    Phase one aggregates rows per (partition, block) and takes prefix sums
    over the much smaller block table; phase two adds the running totals
    inside each block, whose rows are few. Adds `<prefix>_rows` (earlier rows)
    and, per value column v, `<prefix>_sum_<v>` and `<prefix>_count_<v>` over
    earlier rows with a non-NULL v. `counted_from` may name a cheaper source of the
    same rows for phase one.
    """
    partition = list(partition)
    keys = partition + [block]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for v in values:
        aggs += [F.sum(F.col(v)).alias(f"_sum_{v}"), F.count(F.col(v)).alias(f"_count_{v}")]
    sums = ["_rows"] + [f"_{kind}_{v}" for v in values for kind in ("sum", "count")]
    blocks = (df if counted_from is None else counted_from).groupBy(*keys).agg(*aggs)
    offsets = _exclusive_prefix(blocks, partition, block, sums)

    inner = Window.partitionBy(*keys).orderBy(*[F.col(c) for c in order]).rowsBetween(Window.unboundedPreceding, -1)
    joined = df.join(offsets, keys, "inner")
    out = joined.withColumn(f"{prefix}_rows", (F.col("_before__rows") + F.count(F.lit(1)).over(inner)).cast("long"))
    for v in values:
        s = F.coalesce(F.sum(F.col(v)).over(inner), F.lit(0))
        n = F.count(F.col(v)).over(inner)
        out = out.withColumn(f"{prefix}_sum_{v}", F.col(f"_before__sum_{v}") + s)
        out = out.withColumn(f"{prefix}_count_{v}", (F.col(f"_before__count_{v}") + n).cast("long"))
    return out.drop(*[f"_before_{c}" for c in sums])


def sequence_positions(
    df: DataFrame, partition: Sequence[str], block: str, order: Sequence[str], out: str = "seq"
) -> DataFrame:
    """1-based position of each row within `partition` by `order`, computed in two phases."""
    totals = running_totals(df, partition, block, order, (), prefix="_pos")
    return totals.withColumn(out, (F.col("_pos_rows") + 1).cast("long")).drop("_pos_rows")


def mean_or_null(total: Column, count: Column) -> Column:
    """total / count as a double, NULL when count is 0."""
    return F.when(count > 0, total.cast("double") / count)
