"""Count word sequences over a whole corpus.

Tasks turn texts into numbered words and count sequences with array operations,
batch by batch; Spark then adds up the counts. Before longer sequences are
counted, sets of shorter ones can be marked in a bitmap of bounded size, so that
sequences which can't matter are passed over where they are found. A bitmap may
also let others through, which costs time only: all counts are exact.

Memory grows with the longest single text, since a text is never split.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.operators.relational import materialize

#: The token that ends a text or a piece of it. No word contains it.
BREAK = b"\n"
CHUNK_BYTES = 2 << 20
SMALLEST_BITMAP, LARGEST_BITMAP = 16, 27
COUNTED = "family string, phrase string, n long, code long"

Accept = Callable[[np.ndarray, np.ndarray], np.ndarray]


def character_table(spaces: bytes, breaks: bytes = b"") -> bytes:
    """For `bytes.translate`: A-Z in lower case, `spaces` as spaces and `breaks` as breaks."""
    table = bytearray(range(256))
    table[65:91] = range(97, 123)
    for b in spaces:
        table[b] = 32
    for b in breaks:
        table[b] = BREAK[0]
    return bytes(table)


def _split(stream: bytes) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """The words between spaces, and which of them are breaks."""
    data = np.frombuffer(stream, np.uint8)
    space = data == 32
    lengths = np.diff(np.flatnonzero(np.r_[True, space, True])) - 1
    letters, offsets = data[~space], np.r_[0, np.cumsum(lengths[lengths > 0])]
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    return words, letters[offsets[:-1]] == BREAK[0]


def _word_codes(words: pa.LargeBinaryArray, seed: int) -> np.ndarray:
    """A 64-bit code of each word."""
    offsets = np.frombuffer(words.buffers()[1], np.int64, len(words) + 1, words.offset * 8)
    letters = np.frombuffer(words.buffers()[2], np.uint8)[offsets[0] : offsets[-1]].astype(np.uint64) + np.uint64(seed | 1)
    places = np.arange(len(letters)) - np.repeat(offsets[:-1] - offsets[0], np.diff(offsets))
    powers = np.cumprod(np.full(places.max(initial=0) + 1, 0x9E3779B97F4A7C15, np.uint64))
    codes = np.add.reduceat(letters * powers[places], offsets[:-1] - offsets[0]) if len(words) else np.zeros(0, np.uint64)
    return (codes ^ (codes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)


class Tokens:
    """The words of some texts as numbers, with a break after each text."""

    def __init__(self, texts: Iterable[bytes], characters: bytes, family: bytes = b""):
        stream = BREAK.join([t.translate(characters) for t in texts] + [b""]).replace(BREAK, b" \n ")
        words, self.is_break = _split(stream)
        words = words.dictionary_encode()
        self.distinct, self.ids = words.dictionary, words.indices.to_numpy().astype(np.int64)
        self.distinct_codes = _word_codes(self.distinct, zlib.crc32(family))
        self.codes = self.distinct_codes[self.ids]

    def sequence_codes(self, length: int) -> np.ndarray:
        """A 64-bit code of the `length` tokens from each position on."""
        codes = self.codes
        for k in range(1, length):
            codes = (codes[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ self.codes[k:]
            codes ^= codes >> np.uint64(29)
        return codes

    def positions(self, length: int, accept: Accept | None, last_may_break: bool) -> np.ndarray:
        """Where an accepted sequence starts that no break interrupts."""
        n = len(self.ids) - length + 1
        if n <= 0:
            return np.zeros(0, np.int64)
        fits = np.ones(n, bool)
        for k in range(length - 1 if last_may_break and length > 1 else length):
            fits &= ~self.is_break[k : k + n]
        if length == 1 and last_may_break:
            fits[:] = True
        if accept is not None:
            shorter = self.sequence_codes(length - 1)
            fits &= accept(shorter[:n], shorter[1 : n + 1])
        return np.flatnonzero(fits)

    def group(self, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The start of one sequence of each group of equal ones, and the size of each group."""
        if length == 1:
            counts = np.bincount(self.ids[starts], minlength=len(self.distinct))
            first = np.zeros(len(self.distinct), np.int64)
            first[self.ids[starts]] = starts
            return first[counts > 0], counts[counts > 0]
        key, size, base = self.ids[starts], len(self.distinct), len(self.distinct)
        for k in range(1, length):
            if size > (1 << 62) // base:
                known, key = np.unique(key, return_inverse=True)
                size = len(known)
            key, size = key * base + self.ids[starts + k], size * base
        order = np.argsort(key)
        bounds = np.flatnonzero(np.r_[True, np.diff(key[order]) != 0]) if len(key) else np.zeros(0, np.int64)
        return starts[order[bounds]], np.diff(np.r_[bounds, len(key)])

    def phrases(self, starts: np.ndarray, length: int) -> pa.Array:
        """The sequences as texts, their words joined by spaces."""
        words = [self.distinct.take(pa.array(self.ids[starts + k])) for k in range(length)]
        return pc.binary_join_element_wise(*words, pa.scalar(b" ", pa.large_binary())).cast(pa.binary()).cast(pa.string())


def chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts, NULL ones as empty, in lists of about `CHUNK_BYTES`, so that few words are in memory at once."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + CHUNK_BYTES, "right")))
        yield [t or b"" for t in texts.slice(start, stop - start).to_pylist()]
        start = stop


def count_sequences(texts: DataFrame, length: int, characters: bytes, min_count: int = 1, accept: Accept | None = None,
                    last_may_break: bool = False) -> DataFrame:
    """(family, phrase, n, code): how often each sequence of `length` words occurs in the texts of a family.

    `texts` has the columns family and text. `accept` gets the codes of a sequence without its last word and
    without its first, as arrays, and tells which to count. With `last_may_break`, the end of a text counts as a word.

    Most sequences of a corpus are rare. With a `min_count`, codes alone are counted first, which are small. The words
    of a sequence then are only shuffled if its code is frequent, and are counted by themselves, whatever their code.
    """

    def counter(likely=None, columns=("family", "phrase", "n", "code")):
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for family in pc.unique(batch["family"]).to_pylist():
                    members = batch["text"].filter(pc.equal(batch["family"], family)).cast(pa.binary())
                    for part in chunks(members):
                        tokens = Tokens(part, characters, family.encode())
                        starts, codes = tokens.positions(length, accept, last_may_break), tokens.sequence_codes(length)
                        if likely is not None:
                            starts = starts[likely.value.has(codes[starts])]
                        chosen, counts = tokens.group(starts, length)
                        made = {"n": pa.array(counts.astype(np.int64)), "code": pa.array(codes[chosen].view(np.int64))}
                        if "phrase" in columns:
                            made |= {"family": pa.array([family] * len(chosen), pa.string()), "phrase": tokens.phrases(chosen, length)}
                        yield pa.RecordBatch.from_arrays([made[c] for c in columns], names=list(columns))
        return count

    rows, likely = texts.select("family", "text"), None
    if min_count > 1:
        codes = rows.mapInArrow(counter(columns=("code", "n")), "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
        likely = texts.sparkSession.sparkContext.broadcast(Marks(materialize(codes.where(F.col("n") >= min_count).select("code"))))
    found = rows.mapInArrow(counter(likely), COUNTED)
    counted = found.groupBy("family", "phrase").agg(F.sum("n").alias("n"), F.min("code").alias("code"))
    return counted.where(F.col("n") >= min_count)


class Marks:
    """A set of sequence codes as a bitmap, at most 16 MB large. It holds every code of the set, and by chance a few others."""

    def __init__(self, codes: DataFrame):
        rows = codes.count()
        self.width = min(LARGEST_BITMAP, max(SMALLEST_BITMAP, (16 * rows).bit_length()))
        slot = F.shiftrightunsigned("code", 64 - self.width) + 1
        parts = codes.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
        self.bits = np.zeros((1 << self.width) // 8, np.uint8)
        for r in parts:
            at = (r["part"] - 1) * 4096
            self.bits[at : at + 4096] = np.frombuffer(r["bits"], np.uint8)

    def has(self, codes: np.ndarray) -> np.ndarray:
        slots = codes >> np.uint64(64 - self.width)
        return (self.bits[(slots >> np.uint64(3)).astype(np.int64)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1
