"""Find near copies by SimHash fingerprints within a few bits of each other.

Candidates come from meet-in-the-middle ball hashing: every distinct
fingerprint is posted under each variant that lies within half the maximum
distance, so two close fingerprints meet at a variant between them. An odd
distance has no exact half. Then one of three bit blocks is left out of the
variant in turn: some block holds a differing bit, and without it the rest is
an even distance. Fingerprints that meet are compared bit by bit.

A document without words has fingerprint zero and is linked like any other.
NULL texts have no words. Repeated rows have equal fingerprints. A NULL
doc_id gets a component but never names one unless the component has no other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.components import connected_components
from pitchlake.operators.relational import materialize

SEED = 42
BLOCKS = [(1 << 22) - 1, ((1 << 21) - 1) << 22, ((1 << 21) - 1) << 43]
SHINGLES_AT_ONCE = 1 << 16


def simhash(text: bytes | None, shingle_words: int) -> int:
    """The majority of every bit over the hashes of all word shingles, repeats included."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    total = len(words) - shingle_words + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", total)
    ones = np.zeros(64, np.int64)
    for i in range(0, total, SHINGLES_AT_ONCE):
        part = hashes[i : i + SHINGLES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The 64-bit fingerprint of every document's whole text: (doc_id, fp)."""

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        values = np.fromiter((simhash(t.as_py(), shingle_words) for t in texts), "<u8", len(texts))
        return pa.array(values.view("<i8"))

    return docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col).cast("binary")).alias("fp"))


def _masks(max_bits: int) -> list[int]:
    return BLOCKS if max_bits % 2 else [0]


def _variants(max_bits: int):
    """Post each fingerprint under (block, variant)."""

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 2048):
                fp = batch.column(0)[i : i + 2048].to_numpy(zero_copy_only=False).view(np.uint64)
                for block, mask in enumerate(_masks(max_bits)):
                    flips = [0] + [1 << b for b in range(64) if not mask >> b & 1] * (max_bits >= 2)
                    keys = (fp & np.uint64(~mask & (1 << 64) - 1))[:, None] ^ np.array(flips, np.uint64)[None, :]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(keys.size, block, np.int8)), pa.array(keys.ravel().view(np.int64)),
                         pa.array(np.repeat(fp, len(flips)).view(np.int64))],
                        ["block", "variant", "fp"],
                    )

    return post


def _group_links(fp: np.ndarray, variant: int, mask: int, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect one large group, without comparing all its pairs.

    Outside the block, members differ in at most two bits. So members with
    equal blocks are close enough, and so are those whose blocks differ in one bit.
    Pairs that differ in several bits of this block and also elsewhere, or in two
    bits of this block alone, meet under another block. What is left are members
    that equal the variant outside the block and differ inside it.
    """
    block = fp & np.uint64(mask)
    values, first, which = np.unique(block, return_index=True, return_inverse=True)
    heads = fp[first]
    yield fp, heads[which]
    if not mask:
        return
    bits = [1 << b for b in range(64) if mask >> b & 1]

    def near(values: np.ndarray, heads: np.ndarray, flips: Iterator[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for flip in flips:
            other = values ^ np.uint64(flip)
            at = np.minimum(np.searchsorted(values, other), len(values) - 1)
            hit = (values[at] == other) & (values < other)
            if hit.any():
                yield heads[hit], heads[at[hit]]

    yield from near(values, heads, iter(bits))
    if max_bits >= 3:
        exact = np.unique(fp[(fp & np.uint64(~mask & (1 << 64) - 1)) == np.uint64(variant)])
        if len(exact) > 1:
            triples = (x | y | z for i, x in enumerate(bits) for j, y in enumerate(bits[:i]) for z in bits[:j])
            yield from near(exact & np.uint64(mask), exact, triples)


def _links(max_bits: int, small_group: int = 48):
    """Verified links between fingerprints that share a variant, no more than connect them."""

    def batch_links(block, variant, fp) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        starts = np.flatnonzero(np.r_[True, (variant[1:] != variant[:-1]) | (block[1:] != block[:-1])])
        sizes = np.diff(np.r_[starts, len(fp)])
        size_of = np.repeat(sizes, sizes)
        left = np.repeat(starts + sizes, sizes) - np.arange(len(fp))
        at = np.flatnonzero((size_of > 1) & (size_of <= small_group))
        for shift in range(1, small_group):
            at = at[left[at] > shift]
            if not len(at):
                break
            close = np.bitwise_count(fp[at] ^ fp[at + shift]) <= max_bits
            yield fp[at[close]], fp[at[close] + shift]
        for start, size in zip(starts[sizes > small_group], sizes[sizes > small_group]):
            mask = _masks(max_bits)[block[start]]
            yield from _group_links(fp[start : start + size], int(variant[start]), mask, max_bits)

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            while (up := parent.setdefault(x, x)) != x:
                parent[x] = x = parent[up]
            return x

        def new_links(block, variant, fp) -> pa.RecordBatch:
            out: list[tuple[int, int]] = []
            found = [np.stack(x) for x in batch_links(block, variant, fp)]
            pairs = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.zeros((2, 0), np.uint64)
            for x, y in pairs.T.tolist():
                if (p := root(x)) != (q := root(y)):
                    parent[max(p, q)] = min(p, q)
                    out.append((x, y))
            ends = np.array(out, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

        kept = [np.zeros(0, np.int8), np.zeros(0, np.uint64), np.zeros(0, np.uint64)]
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            columns = [columns[0], columns[1].view(np.uint64), columns[2].view(np.uint64)]
            rows = [np.concatenate(x) for x in zip(kept, columns)]
            if not len(rows[0]):
                continue
            last = np.flatnonzero((rows[0] != rows[0][-1]) | (rows[1] != rows[1][-1]))
            cut = last[-1] + 1 if len(last) else 0
            kept = [x[cut:] for x in rows]
            if cut:
                yield new_links(*(x[:cut] for x in rows))
        if len(kept[0]):
            yield new_links(*kept)

    return connect


def fingerprint_links(fps: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most `max_bits` apart.

    Every pair within the distance ends in one component; links that would only
    join fingerprints already connected in the same task are left out. At most
    3 bits are supported, with up to 132 postings per fingerprint. A variant's
    group is bounded by its bits: at most 44 x 2^22 fingerprints can meet there.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be from 0 to 3")
    posted = fps.select("fp").mapInArrow(_variants(max_bits), "block byte, variant long, fp long")
    met = posted.repartition("block", "variant").sortWithinPartitions("block", "variant")
    return met.mapInArrow(_links(max_bits), "a long, b long")


def near_copy_components(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: doc_id, fp (its fingerprint) and component_id (the smallest doc_id reachable)."""
    marked = materialize(fingerprints(docs, shingle_words, id_col, text_col))
    distinct = materialize(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    members = connected_components(fingerprint_links(distinct, max_bits)).withColumnRenamed("node", "fp")
    named = members.join(distinct, "fp")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = members.join(smallest, "component").select("fp", "component_id")
    of_print = distinct.join(linked, "fp", "left").select("fp", F.coalesce("component_id", "first_id").alias("component_id"))
    return marked.join(of_print, "fp").select("doc_id", "fp", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents whose doc_id is the smallest of their near copies, each once.

    A row without a doc_id can't be told from others by id and stays.
    """
    groups = near_copy_components(docs, shingle_words, max_bits)
    firsts = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    kept = docs.join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)
    return kept.unionByName(docs.where(F.col("doc_id").isNull()))
