"""Mix sources to target weights by weighted fair queueing.

Every source's documents are shuffled by a hash and queue up. A document's
virtual finish time is the source's cumulative words, the document included,
divided by the source's target. All documents are sorted by that time and
taken until the budget, the words of the whole corpus, is spent. A source may
queue up to three times over, so one with a large target repeats its documents.

A NULL text has no words. NULL is a source of its own. Documents without words
are never taken. Repeated rows are separate documents. Results depend on the rows alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.operators.relational import materialize

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 4096


def word_count(text: str | Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Add `target` to (source, source_size): a share of all words by weight, at most `max_repeats` times the size.

    Sources in code-point order, NULL last, weigh 1, 2, 3, repeating. What a
    source can't take is shared again among the others by weight. The share per
    unit of weight then is one number: sources are capped in the order of size
    by weight until the rest can take theirs.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    ratio = F.col("source_size") / F.col("weight")
    by_ratio = Window.orderBy(ratio, F.col("source").asc_nulls_last())
    weighed = sizes.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1)
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    after = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - max_repeats * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    level = weighed.withColumn("level", left / F.sum("weight").over(after))
    capped = F.col("level") > max_repeats * ratio
    shared = F.max(F.when(~capped, F.col("level"))).over(everything)
    first_open = level.withColumn("shared", shared)
    target = F.least(F.lit(float(max_repeats)) * F.col("source_size"), F.coalesce("shared", "level") * F.col("weight"))
    return first_open.select("source", "source_size", target.cast("double").alias("target"))


def _queue(docs: DataFrame) -> DataFrame:
    """Add `ahead`: the source's words up to and including each document, in shuffled order.

    Sums are taken per hash range first, so no source is summed in one task.
    """
    bucket = F.shiftrightunsigned("turn", 52)
    queued = docs.withColumn("turn", F.xxhash64("doc_id", F.lit("turn"))).withColumn("bucket", bucket)
    totals = queued.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        F.col("source").alias("s"), F.col("bucket").alias("b"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start")
    )
    order = Window.partitionBy("source", "bucket").orderBy("turn", "doc_id", "size")
    within = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        queued.withColumn("within", within)
        .join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
        .withColumn("ahead", F.col("start") + F.col("within"))
        .drop("s", "b", "start", "within", "bucket")
    )


def mix_sources(docs: DataFrame, max_repeats: int = 3, text_col: str = "text") -> DataFrame:
    """Per document: doc_id, size, source_size, target (its source's), taken (words the mix takes) and source."""
    sized = docs.select("doc_id", "source", word_count(text_col).alias("size"))
    sized = materialize(sized)
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), max_repeats)
    targets = sources.withColumnRenamed("source", "s")
    queued = _queue(sized).join(targets, F.col("source").eqNullSafe(F.col("s"))).drop("s")
    queued = materialize(queued)

    def finish(turn: Column) -> Column:
        time = ((turn - 1) * F.col("source_size") + F.col("ahead")) / F.col("target")
        return F.struct(time.alias("time"), F.col("turn"), F.col("doc_id"))

    turns = F.explode(F.sequence(F.lit(1), F.lit(max_repeats))).alias("nth")
    entries = queued.where(F.col("size") > 0).select("*", turns).select("size", finish(F.col("nth")).alias("at"))
    ordered = materialize(
        entries.repartitionByRange("at").withColumn("part", F.spark_partition_id())
    )
    parts = ordered.groupBy("part").agg(F.sum("size").alias("words"))
    running = F.sum("words").over(Window.orderBy("part"))
    budget = sized.select(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    last = parts.withColumn("through", running).where(F.col("through") >= budget).orderBy("part").select(
        "part", (F.col("through") - F.col("words")).alias("before")
    ).first()
    if last is None:
        taken = F.lit(0).cast("long")
    else:
        spent = last["before"] + F.sum("size").over(Window.orderBy("at"))
        cut = ordered.where(F.col("part") == last["part"]).select("at", spent.alias("spent")).where(F.col("spent") <= budget)
        first_in_part = ordered.where(F.col("part") == last["part"]).agg(F.min("at").alias("at"))
        limit = cut.agg(F.max("at").alias("at")).first()["at"]
        edge = limit or first_in_part.first()["at"]
        bound = F.struct(F.lit(edge["time"]).alias("time"), F.lit(edge["turn"]).alias("turn"),
                         F.lit(edge["doc_id"]).cast(docs.schema["doc_id"].dataType).alias("doc_id"))
        within = (lambda at: at <= bound) if limit else (lambda at: at < bound)
        copies = sum((F.when(within(finish(F.lit(n))), 1).otherwise(0) for n in range(1, max_repeats + 1)), F.lit(0))
        taken = F.when(F.col("size") > 0, F.col("size") * copies).otherwise(0).cast("long")
    return queued.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "source")


def keep_mixed(docs: DataFrame, max_repeats: int = 3) -> DataFrame:
    """The documents that the mix takes, with `copies`, how often it takes each.

    Rows that share a doc_id are mixed one by one and then get the copies of the one taken most.
    """
    mixed = mix_sources(docs, max_repeats).where(F.col("taken") > 0)
    copies = mixed.groupBy("doc_id").agg(F.max(F.col("taken") / F.col("size")).cast("int").alias("copies"))
    kept = docs.drop("copies").alias("d").join(copies.withColumnRenamed("doc_id", "mixed_id").alias("m"),
                                               F.col("d.doc_id").eqNullSafe(F.col("m.mixed_id")))
    return kept.select("d.*", "m.copies")
