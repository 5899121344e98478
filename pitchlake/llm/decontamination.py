"""Find benchmark passages in documents with suffix arrays.

Each batch of documents is a shard with its own suffix array over words. Every
suffix of every benchmark item is searched in it by bisection, which gives all
places that start with a whole window of the item, and from there the longest
verbatim match. Only document positions from which the text goes on for a
whole window in word pairs that the benchmark has enter the array; no other can match.

Words are runs of letters, digits and non-ASCII characters, with A-Z in lower
case. NULL and empty texts have none. An item shorter than the window is one
window; an item without words matches nothing. Items with equal ids count as one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from pitchlake.llm.words import unused_name, words_of
from pitchlake.sources.workspace import fresh_dir

ITEM_BYTES_PER_PASS = 8 << 20
PAIRS_AT_ONCE = 1 << 20


@dataclass
class Items:
    """Benchmark texts as one array of word numbers from 1; 0 ends every item."""

    numbers: dict[bytes, int]
    words: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    item_of: np.ndarray
    pairs: np.ndarray
    shortest: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes | None], window: int) -> Items:
        numbers: dict[bytes, int] = defaultdict(lambda: len(numbers) + 1)
        words, starts, windows, item_of = [], [], [], []
        for item, text in enumerate(texts):
            own = [numbers[w] for w in words_of(text)]
            size = min(window, len(own))
            for i in range(len(own) - size + 1 if own else 0):
                starts.append(len(words) + i)
                windows.append(size)
                item_of.append(item)
            words += [*own, 0]
        text = np.array(words + [0], np.int64)
        shortest = np.full(len(numbers) + 1, np.iinfo(np.int64).max)
        first = np.array(starts, np.int64)
        np.minimum.at(shortest, text[first], np.array(windows, np.int64))
        joined = (text[:-1] > 0) & (text[1:] > 0)
        pairs = np.unique((text[:-1] << 32 | text[1:])[joined])
        return cls(dict(numbers), text, first, np.array(windows, np.int64), np.array(item_of, np.int64), pairs, shortest)

    def spans(self, text: np.ndarray) -> np.ndarray:
        """For each position, how many words follow in pairs that the items have, itself included."""
        n = len(text)
        goes_on = np.zeros(n, bool)
        at = np.flatnonzero((text[:-1] > 0) & (text[1:] > 0))
        if len(self.pairs):
            pair = text[at] << 32 | text[at + 1]
            goes_on[at] = self.pairs[np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)] == pair
        ends = np.where(goes_on, n, np.arange(n))
        return (np.minimum.accumulate(ends[::-1])[::-1] - np.arange(n) + 1) * (text > 0)


def suffix_array(text: np.ndarray, positions: np.ndarray, depth: int) -> np.ndarray:
    """`positions` sorted by the words that follow them, compared up to `depth` words; 0 ends a text.

    Ranks double their reach in each step: the rank of a position and that of the
    position behind its reach decide the next one.
    """
    rank, reach = text.copy(), 1
    while reach < depth:
        behind = np.zeros_like(rank)
        behind[:-reach] = rank[reach:]
        rank = np.unique(np.where(text > 0, rank * (int(rank.max()) + 1) + behind, 0), return_inverse=True)[1].astype(np.int64)
        reach *= 2
    return positions[np.argsort(rank[positions], kind="stable")]


def _bisect(text: np.ndarray, order: np.ndarray, items: Items, upper: bool) -> np.ndarray:
    """For each item window, how many of the sorted suffixes are below it (`upper`: or start with it)."""
    low, high = np.zeros(len(items.starts), np.int64), np.full(len(items.starts), len(order), np.int64)
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        after = np.full(len(open_), upper)
        same, at = np.arange(len(open_)), 0
        while same.size:
            same = same[items.windows[open_[same]] > at]
            mine, other = text[order[middle[same]] + at], items.words[items.starts[open_[same]] + at]
            after[same[mine != other]] = (mine < other)[mine != other]
            same, at = same[mine == other], at + 1
        low[open_[after]] = middle[after] + 1
        high[open_[~after]] = middle[~after]
    return low


def find_passages(texts: list[bytes | None], items: Items) -> tuple[list[int], np.ndarray, list[dict]]:
    """Per text: its words, its words inside a window, and per item the longest match as (start, length)."""
    get, sizes, parts = items.numbers.get, [], []
    for text in texts:
        own = words_of(text)
        sizes.append(len(own))
        parts.append(np.fromiter((get(w, 0) for w in own), np.int64, len(own)))
        parts.append(np.zeros(1, np.int64))
    text = np.concatenate([*parts, np.zeros(1, np.int64)])
    begins = np.cumsum([0, *(n + 1 for n in sizes)])
    hits, found = np.zeros(len(text) + 1, np.int64), [{} for _ in texts]
    span = items.spans(text)
    positions = np.flatnonzero((text > 0) & (span >= items.shortest[text]))
    if len(positions) and len(items.starts):
        # only the words around possible matches are ranked
        used = np.zeros(len(text) + 1, np.int64)
        np.add.at(used, positions, 1)
        np.add.at(used, positions + span[positions], -1)
        near = np.flatnonzero(np.cumsum(used)[:-1] > 0)
        gap = np.diff(near, prepend=near[0] - 1) > 1
        at = np.arange(len(near)) + np.cumsum(gap)
        small, back = np.zeros(int(at[-1]) + 2, np.int64), np.zeros(int(at[-1]) + 2, np.int64)
        small[at], back[at] = text[near], near
        order = suffix_array(small, at[np.searchsorted(near, positions)], int(items.windows.max()))
        low, high = _bisect(small, order, items, False), _bisect(small, order, items, True)
        for suffix in np.flatnonzero(high > low):
            for i in range(low[suffix], high[suffix], PAIRS_AT_ONCE):
                places = back[order[i : min(i + PAIRS_AT_ONCE, high[suffix])]]
                np.add.at(hits, places, 1)
                np.add.at(hits, places + items.windows[suffix], -1)
                length, open_ = np.full(len(places), items.windows[suffix]), np.arange(len(places))
                while open_.size:
                    word = items.words[items.starts[suffix] + length[open_]]
                    open_ = open_[(text[places[open_] + length[open_]] == word) & (word > 0)]
                    length[open_] += 1
                owner = np.searchsorted(begins, places, "right") - 1
                best = np.lexsort((places, -length, owner))
                best = best[np.r_[True, owner[best][1:] != owner[best][:-1]]]
                item = int(items.item_of[suffix])
                for doc, place, size in zip(owner[best].tolist(), (places - begins[owner])[best].tolist(), length[best].tolist()):
                    old = found[doc].get(item)
                    if old is None or (-size, place) < (-old[1], old[0]):
                        found[doc][item] = (place, size)
    covered = np.cumsum(hits)[:-1] > 0
    return sizes, covered, found


RUNS = "array<struct<start: bigint, stop: bigint>>"


def _search(shared: Broadcast, window: int, kind: DataType):
    """A column function that searches texts for the items of one part, a broadcast (ids, texts)."""
    loaded: list[Items] = []
    match = pa.struct([("item_id", to_arrow_type(kind)), ("start", pa.int64()), ("length", pa.int64())])
    run = pa.struct([("start", pa.int64()), ("stop", pa.int64())])

    @F.arrow_udf(f"struct<n_words: bigint, hits: {RUNS}, matches: array<struct<item_id: {kind.simpleString()}, start: bigint, length: bigint>>>")
    def search(column: pa.Array) -> pa.Array:
        ids, texts = shared.value
        if not loaded:
            loaded.append(Items.of(texts, window))
        n_words, runs, matches = [], [], []
        for i in range(0, len(column), 512):
            sizes, covered, found = find_passages(column[i : i + 512].to_pylist(), loaded[0])
            begin = 0
            for size, of_items in zip(sizes, found):
                edges = np.flatnonzero(np.diff(covered[begin : begin + size].astype(np.int8), prepend=0, append=0)) if of_items else []
                runs.append([{"start": int(a), "stop": int(b)} for a, b in zip(edges[::2], edges[1::2])])
                matches.append([{"item_id": ids[k], "start": a, "length": n} for k, (a, n) in sorted(of_items.items())])
                begin += size + 1
            n_words += sizes
        arrays = [pa.array(n_words, pa.int64()), pa.array(runs, pa.list_(run)), pa.array(matches, pa.list_(match))]
        return pa.StructArray.from_arrays(arrays, ["n_words", "hits", "matches"])

    return search.asNondeterministic()


def _parts(items: DataFrame) -> Iterator[tuple[list, list[bytes]]]:
    """Ids and texts of the items in parts of at most ITEM_BYTES_PER_PASS, or of one larger item; one part at least."""
    ids, texts, size = [], [], 0
    for row in items.orderBy("id", "text").toLocalIterator():
        text = bytes(row["text"] or b"")
        if texts and size + len(text) > ITEM_BYTES_PER_PASS:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(row["id"])
        texts.append(text)
        size += len(text)
    yield ids, texts


def _search_in_passes(docs: DataFrame, text: Column, parts: Iterator[tuple[list, list[bytes]]], window: int, kind: DataType) -> DataFrame:
    """(key, hits, matches) of the texts that hold passages, by the digest of the text; one pass and one broadcast at a time."""
    spark, path = docs.sparkSession, fresh_dir(docs.sparkSession, "passages")
    for part in parts:
        shared = spark.sparkContext.broadcast(part)
        found = docs.select(F.sha2(text, 256).alias("key"), _search(shared, window, kind)(text).alias("found"))
        found = found.where(F.size("found.matches") > 0).select("key", "found.hits", "found.matches")
        found.dropDuplicates(["key"]).write.mode("append").parquet(path)
        shared.destroy()
    gathered = [F.flatten(F.collect_list(c)).alias(c) for c in ("hits", "matches")]
    return spark.read.parquet(path).groupBy("key").agg(*gathered)


def _covered_words(runs):
    """Words inside any of the runs, which may overlap."""
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(
        F.array_sort(runs), start,
        lambda a, r: F.struct((a.words + F.greatest(r.stop - F.greatest(r.start, a.end), F.lit(0))).alias("words"),
                              F.greatest(a.end, r.stop).alias("end")),
        lambda a: a.words,
    )


def mark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", out_col: str = "passages") -> DataFrame:
    """Add or replace `out_col` in document: a struct of n_words, n_hit and matches.

    n_hit counts words inside an occurrence of any item window. `matches` has one
    entry per item with an occurring window: item_id, and start and length in
    words of the longest verbatim match. The benchmark is searched for in parts of
    at most 8 MB of text, or of one item that is larger. A single part is searched
    for when the result is read. Of several, each is sent to the executors alone and
    searched for in a pass of its own, and what was found is joined to the documents.
    """
    kind, text = benchmark.schema[item_col].dataType, F.col(text_col).cast("binary")
    parts = _parts(benchmark.select(F.col(item_col).alias("id"), F.col(item_text_col).cast("binary").alias("text")))
    first, second = next(parts), next(parts, None)
    columns, name = [c for c in docs.columns if c != out_col], unused_name(docs, "found")
    only = ([], []) if second else first
    out = docs.withColumn(name, _search(docs.sparkSession.sparkContext.broadcast(only), window, kind)(text))
    found = F.col(name)
    hits, matches = found["hits"], found["matches"]
    if second:
        passes = _search_in_passes(docs, text, chain([first, second], parts), window, kind)
        key, others = unused_name(out, "key"), unused_name(out, "passes")
        passes = passes.select(F.col("key").alias(key), F.struct("hits", "matches").alias(others))
        out = out.withColumn(key, F.sha2(text, 256)).join(passes, key, "left")
        hits, matches = (F.coalesce(F.col(others)[c], found[c]) for c in ("hits", "matches"))
    best = F.filter(matches, lambda m: ~F.exists(matches, lambda o: o["item_id"].eqNullSafe(m["item_id"]) & (
        (o["length"] > m["length"]) | ((o["length"] == m["length"]) & (o["start"] < m["start"])))))
    passages = F.struct(found["n_words"].alias("n_words"), _covered_words(hits).alias("n_hit"), F.array_distinct(best).alias("matches"))
    return out.select(*columns, passages.alias(out_col))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents without any benchmark window, unchanged."""
    found = unused_name(docs, "passages")
    return mark_passages(docs, benchmark, window, out_col=found).where(F.col(found)["n_hit"] == 0).select(*docs.columns)
