"""Score toxicity with logistic regression over hashed word n-grams and skip-grams.

The model is trained online with FTRL-proximal: every coordinate has its own
learning rate, and an L1 penalty leaves most weights at zero, so that the few
others can be sent to every executor. A text's features are the distinct words,
pairs of neighbouring words and pairs with one word between them.

NULL and empty texts have no features and get the score of the bias alone.
Training rows with a NULL label are left out. Repeated rows are separate examples.
Without a single training row nothing is known to be toxic, and every text scores 0.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.words import unused_name, words_of

SLOTS = 1 << 20


def text_slots(text: bytes | None) -> np.ndarray:
    """Slots from 1 of the text's words, word pairs and skip pairs, repeats included."""
    words = words_of(text)
    one = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    mixed = one * np.uint64(0x9E3779B97F4A7C15)
    pairs = (mixed[:-1] ^ (one[1:] + np.uint64(1))) * np.uint64(0xC2B2AE3D27D4EB4F)
    skips = (mixed[:-2] ^ (one[2:] + np.uint64(2))) * np.uint64(0x165667B19E3779F9)
    slots = np.concatenate([mixed, pairs, skips]) >> np.uint64(44)
    return np.maximum(slots.astype(np.int64), 1)


def hashed_features(text: bytes | None) -> np.ndarray:
    """The text's distinct slots and slot 0, the bias."""
    return np.concatenate([[0], np.unique(text_slots(text))])


def weighted_sum(table: np.ndarray, text: bytes | None) -> float:
    """The sum of the weights of the text's features; most slots have none and are passed over early."""
    slots = text_slots(text)
    return float(table[0] + table[np.unique(slots[table[slots] != 0])].sum())


@dataclass
class Ftrl:
    """Follow-the-regularised-leader with per-coordinate rates and L1 and L2 penalties."""

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.0

    def __post_init__(self) -> None:
        self.z, self.n = np.zeros(SLOTS), np.zeros(SLOTS)

    def weights(self, at: np.ndarray) -> np.ndarray:
        z = self.z[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - np.where(at == 0, 0.0, self.l1), 0)
        return -shrunk / ((self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2)

    def learn(self, at: np.ndarray, label: int) -> None:
        weights = self.weights(at)
        slope = 1 / (1 + np.exp(-np.clip(weights.sum(), -30, 30))) - label
        step = (np.sqrt(self.n[at] + slope**2) - np.sqrt(self.n[at])) / self.alpha
        self.z[at] += slope - step * weights
        self.n[at] += slope**2


def train(examples: DataFrame, epochs: int = 1) -> DataFrame:
    """The bias and the non-zero weights (slot, weight) learnt from (text, label), read in a hashed order.

    One model sees every example, so give it a bounded sample. Rows are streamed
    and never held together. Without examples there are no rows, not even the bias.
    """

    @F.arrow_udf("array<int>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([hashed_features(t.as_py()).astype(np.int32) for t in texts], pa.list_(pa.int32()))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, examples = Ftrl(), 0
        for batch in batches:
            examples += batch.num_rows
            for slots, label in zip(batch.column(0), batch.column(1).to_pylist()):
                model.learn(slots.values.to_numpy(), label)
        weights = model.weights(np.arange(SLOTS))
        kept = np.union1d([0], np.flatnonzero(weights)) if examples else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(kept, pa.int32()), pa.array(weights[kept])], ["slot", "weight"])

    hashed = examples.where(F.col("label").isNotNull()).select(
        features(F.col("text").cast("binary")).alias("slots"), F.col("label").cast("int").alias("label"),
        F.xxhash64("text").alias("order"),
    )
    turns = hashed.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
    ordered = turns.repartition(1).sortWithinPartitions("epoch", "order", "label").select("slots", "label")
    return ordered.mapInArrow(learn, "slot int, weight double")


def scorer(weights: DataFrame):
    """A column function giving the probability of label 1 for a text, 0 without weights; they are at most one per slot."""
    table, rows = np.zeros(SLOTS), weights.collect()
    if not rows:
        return lambda text: F.lit(0.0)
    for row in rows:
        table[row["slot"]] = row["weight"]
    kept = np.flatnonzero(table)
    shared = weights.sparkSession.sparkContext.broadcast((kept.astype(np.int32), table[kept]))
    loaded: list[np.ndarray] = []

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if not loaded:
            loaded.append(np.zeros(SLOTS))
            loaded[0][shared.value[0]] = shared.value[1]
        sums = np.array([weighted_sum(loaded[0], t.as_py()) for t in texts])
        return pa.array(1 / (1 + np.exp(-np.clip(sums, -30, 30))))

    score = score.asNondeterministic()
    return lambda text: score(F.col(text).cast("binary"))


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """True for the fifth of all ids that is kept from training, by the checksum of the id as text; NULL is kept too."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def train_on_labels(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", max_examples: int = 16000) -> DataFrame:
    """Weights learnt from at most `max_examples` labelled documents that aren't held out, chosen by a hash of the id."""
    usable = labels.where(F.col(label_col).isNotNull() & ~held_out()).select("doc_id", F.col(label_col).alias("label"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "label").limit(max_examples)
    return train(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label"))


def score_toxicity(docs: DataFrame, labels: DataFrame, max_examples: int = 16000) -> DataFrame:
    """Each document with `toxicity`, from 0 to 1, learnt from the labelled documents; 0 if none has a usable label."""
    return docs.withColumn("toxicity", scorer(train_on_labels(docs, labels, max_examples=max_examples))("text"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that score below `threshold`, unchanged; all of them if none has a usable label."""
    score, name = scorer(train_on_labels(docs, labels))("text"), unused_name(docs, "toxicity")
    return docs.withColumn(name, score).where(F.col(name) < threshold).select(*docs.columns)
