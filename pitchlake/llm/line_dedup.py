"""Drop lines that many documents share.

The distinct keys of frequent lines are indexed by a sharded minimal perfect
hash: each shard maps its keys to the slots 0..n-1 of a fingerprint array and
a count array. Documents probe those arrays, so no line is ever joined or
shuffled with its text.

A line's key is the line without ASCII white space at its ends and with A-Z in
lower case. NULL and empty texts are one empty line; empty keys are never
dropped. Repeated rows count as separate documents. Other columns, whatever
their names, pass through unchanged.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.words import unused_name
from pitchlake.operators.relational import materialize

SPACE = b" \t\n\x0b\x0c\r"
KEYS_PER_SHARD = 1 << 18
SHARDS_PER_PASS = 16


def line_keys(text: bytes | None) -> list[bytes]:
    return [line.strip(SPACE).lower() for line in (text or b"").split(b"\n")]


def _hashes(keys: list[bytes]) -> np.ndarray:
    """Two 64-bit halves of each key's 128-bit hash, as a (2, n) array."""
    raw = b"".join(map(xxhash.xxh3_128_digest, keys))
    return np.frombuffer(raw, "<u8").reshape(-1, 2).T


def _positions(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
    x = high + low * np.uint64(2 * level + 1)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return (x ^ (x >> np.uint64(33))) % np.uint64(size)


@dataclass
class PerfectHash:
    """A minimal perfect hash over one shard's keys with the arrays it addresses.

    Level k holds a bit for each key that is alone at its position there; the
    others move to the next level. A key's slot is the number of bits before its own.
    """

    sizes: list[int]
    words: np.ndarray
    fingerprints: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray, counts: np.ndarray) -> PerfectHash:
        sizes, levels, rest = [], [], np.arange(len(high))
        order = []
        while len(rest):
            size = -(-2 * len(rest) // 64) * 64
            at = _positions(high[rest], low[rest], len(sizes), size).astype(np.int64)
            alone = np.bincount(at, minlength=size)[at] == 1
            bits = np.zeros(size, np.uint8)
            bits[at[alone]] = 1
            order.append(rest[alone][np.argsort(at[alone])])
            levels.append(np.packbits(bits, bitorder="little").view("<u8"))
            sizes.append(size)
            rest = rest[~alone]
        slots = np.concatenate(order) if order else np.zeros(0, np.int64)
        words = np.concatenate(levels) if levels else np.zeros(0, "<u8")
        return cls(sizes, words, low[slots], counts[slots])

    def __post_init__(self) -> None:
        self._before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def lookup(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The count stored for each key, 0 for keys that are not in the shard."""
        found = np.zeros(len(high), np.int64)
        open_, first = np.arange(len(high)), 0
        for level, size in enumerate(self.sizes):
            at = _positions(high[open_], low[open_], level, size) + np.uint64(first)
            word, bit = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
            value = self.words[word]
            hit = (value >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(value & ((np.uint64(1) << bit) - np.uint64(1)))
            slot = (self._before[word] + below)[hit]
            same = self.fingerprints[slot] == low[open_[hit]]
            found[open_[hit][same]] = self.counts[slot[same]]
            open_, first = open_[~hit], first + size
        return found


def line_document_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Number of documents that hold each distinct non-empty line key: (high, low, n_docs).

    Counts are summed per batch before the shuffle, so a line found everywhere
    sends one row per batch.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter[bytes] = Counter()
            for text in batch.column(0):
                seen.update({xxhash.xxh3_128_digest(k) for k in line_keys(text.as_py()) if k})
            halves = np.frombuffer(b"".join(seen), "<i8").reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(list(seen.values()), pa.int64())],
                ["high", "low", "n"],
            )

    lines = docs.select(F.col(text_col).cast("binary").alias("text"))
    counted = lines.mapInArrow(count, "high long, low long, n long")
    return counted.groupBy("high", "low").agg(F.sum("n").alias("n_docs"))


def build_line_index(frequent: DataFrame, n_shards: int) -> DataFrame:
    """One row per shard with its perfect hash, fingerprints and counts as packed arrays."""

    def build(table: pa.Table) -> pa.Table:
        high, low = (table[c].to_numpy().view(np.uint64) for c in ("high", "low"))
        index = PerfectHash.build(high, low, table["n_docs"].to_numpy())
        packed = [index.words.tobytes(), index.fingerprints.tobytes(), index.counts.astype("<i8").tobytes()]
        return pa.table({
            "shard": pa.array([table["shard"][0].as_py()], pa.int32()),
            "sizes": pa.array([index.sizes], pa.list_(pa.int64())),
            **{name: pa.array([data], pa.binary()) for name, data in zip(("words", "fingerprints", "counts"), packed)},
        })

    sharded = frequent.withColumn("shard", F.pmod("high", F.lit(n_shards)).cast("int"))
    return sharded.groupBy("shard").applyInArrow(
        build, "shard int, sizes array<long>, words binary, fingerprints binary, counts binary"
    )


def _probe(spark, rows: list, n_shards: int):
    """A UDF that drops the lines found in the given shards from a text."""
    shared = spark.sparkContext.broadcast([tuple(r) for r in rows])
    loaded: dict[int, PerfectHash] = {}

    @F.arrow_udf("struct<n_lines: bigint, n_dropped: bigint, kept: binary>")
    def drop(texts: pa.Array) -> pa.Array:
        if not loaded:
            for shard, sizes, words, prints, counts in shared.value:
                arrays = (np.frombuffer(words, "<u8"), np.frombuffer(prints, "<u8"), np.frombuffer(counts, "<i8"))
                loaded[shard] = PerfectHash(list(sizes), *arrays)
        n_lines, n_dropped, kept = [], [], []
        for text in texts:
            text = text.as_py() or b""
            keys = line_keys(text)
            high, low = _hashes(keys)
            shards = high.view(np.int64) % n_shards
            found = np.zeros(len(keys), bool)
            for shard in np.unique(shards):
                if shard in loaded:
                    mine = np.flatnonzero(shards == shard)
                    found[mine] = loaded[shard].lookup(high[mine], low[mine]) > 0
            found &= np.fromiter(map(bool, keys), bool, len(keys))
            n_lines.append(len(keys))
            n_dropped.append(int(found.sum()))
            kept.append(b"\n".join(x for x, gone in zip(text.split(b"\n"), found) if not gone) if found.any() else None)
        arrays = [pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()), pa.array(kept, pa.binary())]
        return pa.StructArray.from_arrays(arrays, ["n_lines", "n_dropped", "kept"])

    return drop.asNondeterministic()


def drop_shared_lines(docs: DataFrame, min_documents: int = 10, text_col: str = "text", stats_col: str = "line_stats") -> DataFrame:
    """Each document without the lines whose key is found in at least `min_documents` documents.

    Adds or replaces `stats_col`, a struct of n_lines (before dropping) and
    n_dropped. A document that loses every line keeps an empty text; one that
    loses none, a NULL text included, is unchanged.

    Only keys frequent enough to be dropped enter the index. The driver passes
    on at most 16 shards (about 4.2 million keys, 75 MB) at a time; a larger
    index is probed in several passes over the documents, with equal results.
    """
    spark = docs.sparkSession
    counts = line_document_counts(docs, text_col)
    frequent = materialize(counts.where(F.col("n_docs") >= min_documents))
    n_shards = max(1, -(-frequent.count() // KEYS_PER_SHARD))
    index = build_line_index(frequent, n_shards)
    if n_shards > SHARDS_PER_PASS:
        index = materialize(index)
    columns, probed = [c for c in docs.columns if c != stats_col], unused_name(docs, "probed")
    out = docs.select(*columns, F.lit(None).cast("struct<n_lines: bigint, n_dropped: bigint>").alias(stats_col))
    for first in range(0, n_shards, SHARDS_PER_PASS):
        if first:
            out = materialize(out)
        rows = index.where(F.col("shard").between(first, first + SHARDS_PER_PASS - 1)).collect()
        now = out.withColumn(probed, _probe(spark, rows, n_shards)(F.col(text_col).cast("binary")))
        before, found = F.col(stats_col), F.col(probed)
        stats = F.struct(
            F.coalesce(before["n_lines"], found["n_lines"]).alias("n_lines"),
            (F.coalesce(before["n_dropped"], F.lit(0)) + found["n_dropped"]).alias("n_dropped"),
        )
        text = F.when(found["n_dropped"] > 0, found["kept"].cast("string")).otherwise(F.col(text_col))
        out = now.withColumns({stats_col: stats, text_col: text}).select(*columns, stats_col)
    return out


def cut_shared_lines(docs: DataFrame, min_documents: int = 10) -> DataFrame:
    """The documents without their shared lines, with the same columns; `n_chars`, if there, is the new text's length."""
    stats = unused_name(docs, "line_stats")
    cut = drop_shared_lines(docs, min_documents, stats_col=stats)
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        cut = cut.withColumn("n_chars", F.when(F.col(stats)["n_dropped"] > 0, length).otherwise(F.col("n_chars")))
    return cut.select(*docs.columns)
