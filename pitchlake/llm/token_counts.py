"""Count a text's tokens per section while encoding the whole text once.

Encoding sections one by one would split the text where the tokenizer doesn't.
Here the whole text is encoded, every token's span is found from its length,
and spans are joined to sections. A token that crosses a boundary goes to one
section by an explicit rule, so the sections' counts add up to the text's.

Sections are lines, each with its line break. NULL and empty texts are one
empty section without tokens.
"""

from __future__ import annotations

import base64
import re

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RULES = ("first", "last", "most")
#: Runs of white space on which the pattern's look-ahead would exhaust the stack.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{4096,}")


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder:
    """Encodes texts of any content with a vocabulary of byte tokens."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._split = tiktoken.Encoding("split", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._whole = tiktoken.Encoding("whole", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self._sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self._sizes[rank] = len(token)

    def encode(self, text: str) -> list[int]:
        """The text's tokens. A long run of white space is one piece but for its last character before a word, as the pattern has it."""
        tokens, done = [], 0
        for run in LONG_SPACE.finditer(text):
            stop = run.end() - (run.end() < len(text))
            tokens += self._split.encode_ordinary(text[done : run.start()])
            tokens += self._whole.encode_ordinary(text[run.start() : stop])
            done = stop
        return tokens + self._split.encode_ordinary(text[done:])

    def token_bytes(self, text: str) -> np.ndarray:
        """The length in bytes of each of the text's tokens."""
        return self._sizes[np.asarray(self.encode(text), np.int64)]


def attribute(lengths: np.ndarray, boundaries: np.ndarray, rule: str) -> np.ndarray:
    """The section of each token, given token lengths and the sections' start offsets, the first being 0.

    `first` and `last` choose the section of the token's first or last byte;
    `most` the one that holds most of its bytes, the earlier if equal.
    """
    stops = np.cumsum(lengths)
    first = np.searchsorted(boundaries, stops - lengths, "right") - 1
    last = np.searchsorted(boundaries, stops - 1, "right") - 1
    if rule == "first":
        return first
    if rule == "last":
        return last
    chosen = first.copy()
    edges = np.r_[boundaries, np.iinfo(np.int64).max]
    for token in np.flatnonzero(first != last):
        sections = np.arange(first[token], last[token] + 1)
        start, stop = stops[token] - lengths[token], stops[token]
        chosen[token] = sections[np.argmax(np.minimum(edges[sections + 1], stop) - np.maximum(edges[sections], start))]
    return chosen


def count_section_tokens(docs: DataFrame, ranks: dict[bytes, int], rule: str = "first", text_col: str = "text") -> DataFrame:
    """Add `section_tokens` to each document: the number of tokens of every line, in order."""
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    loaded: list[Encoder] = []

    @F.arrow_udf("array<bigint>")
    def count(texts: pa.Array) -> pa.Array:
        if not loaded:
            loaded.append(Encoder(shared.value))
        counts = []
        for text in texts:
            text = text.as_py() or ""
            data = np.frombuffer(text.encode(), np.uint8)
            boundaries = np.r_[0, np.flatnonzero(data == 10) + 1]
            owners = attribute(loaded[0].token_bytes(text), boundaries, rule)
            counts.append(np.bincount(owners, minlength=len(boundaries)))
        return pa.array(counts, pa.list_(pa.int64()))

    return docs.withColumn("section_tokens", count.asNondeterministic()(F.col(text_col)))
