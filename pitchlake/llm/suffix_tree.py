"""Score texts with a probabilistic suffix tree over words.

A word's probability depends on the words before it: on the longest of its contexts
(the last word, the last two, ...) that the tree holds. A context enters the tree when
its next words differ enough from what the next shorter context predicts, and with it
all its own shorter contexts. A word seen often enough after a context has a
probability there, less a discount; what is left is shared out by the shorter context.
The root, without a context, is a smoothed count of single words.

The tree grows with the corpus, so it isn't sent to every task. The logarithm of a
text's probability is a sum over its word sequences, of which each adds what it changes:

    a context s:       log left(s), the share that s leaves to the shorter context
    s with next word:  log P(word | s) - log P(word | shorter s) - log left(s)

So scoring is a join of sequences with their values. The values of the most frequent
sequences, a fixed number, are sent to all tasks, which covers most words of a text and
every hot key; the rest is joined by a shuffle.

NULL and empty texts hold only the end of the text. Repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.llm.ngrams import Marks, Tokens, character_table, chunks, count_sequences
from pitchlake.operators.relational import materialize

CHARACTERS = character_table(spaces=b"\t\n\x0b\x0c\r")
#: Sequences whose values all tasks hold.
FREQUENT = 1 << 20
SCORED = "n_tokens long, known long, base double, gain double, rare array<string>"


def _context(phrase: str = "phrase") -> Column:
    """A sequence without its last word."""
    return F.call_function("substring_index", F.col(phrase), F.lit(" "), F.col("size") - 1)


def _shorter(phrase: str) -> Column:
    """A sequence without its first word."""
    return F.substring(F.col(phrase), F.instr(phrase, " ") + 1, F.length(phrase))


def count_tree_sequences(texts: DataFrame, longest: int, min_count: int) -> tuple[DataFrame, DataFrame]:
    """All single words, and the sequences of up to `longest` + 1 words found `min_count` times: (phrase, n, code, size)."""
    texts = texts.select(F.lit("").alias("family"), "text")
    words = materialize(count_sequences(texts, 1, CHARACTERS, last_may_break=True).withColumn("size", F.lit(1)))
    known, found = words.where(F.col("n") >= min_count), []
    for size in range(2, longest + 2):
        marks = texts.sparkSession.sparkContext.broadcast(Marks(known))
        both = lambda start, end, marks=marks: marks.value.has(start) & marks.value.has(end)
        counted = count_sequences(texts, size, CHARACTERS, min_count, both, last_may_break=True)
        known = materialize(counted.withColumn("size", F.lit(size)))
        found.append(known)
    longer = found[0]
    for more in found[1:]:
        longer = longer.unionByName(more)
    return words.drop("family"), longer.drop("family")


def grow_tree(words: DataFrame, sequences: DataFrame, root: Column, longest: int, discount: float, cost: float) -> DataFrame:
    """(phrase, value): what each sequence adds to the logarithm (base 10) of a text's probability.

    `root` gives a single word's probability from its count n. A context is held if it raises the likelihood of the
    words after it by `cost` nats for each next word that it stores, and one more.
    """
    shorter_p = words.select("phrase", root.alias("p"))
    contexts, nexts = None, None
    counts = words.unionByName(sequences)
    for size in range(2, longest + 2):
        seen = sequences.where(F.col("size") == size).select("phrase", "n", "size", _context().alias("context"), _shorter("phrase").alias("shorter"))
        of_context = counts.where(F.col("size") == size - 1).select(F.col("phrase").alias("context"), F.col("n").alias("context_n"))
        seen = seen.join(of_context, "context").join(shorter_p.withColumnRenamed("phrase", "shorter").withColumnRenamed("p", "shorter_p"), "shorter")
        left = seen.groupBy("context").agg(((F.first("context_n") - F.sum(F.col("n") - discount)) / F.first("context_n")).alias("left"))
        seen = seen.join(left, "context").withColumn("p", (F.col("n") - discount) / F.col("context_n") + F.col("left") * F.col("shorter_p"))
        seen = materialize(seen)
        gain = F.sum(F.col("n") * F.log(F.col("p") / F.col("shorter_p"))) + (F.first("context_n") - F.sum("n")) * F.log(F.first("left"))
        tested = seen.groupBy("context").agg(F.first("left").alias("left"), (gain >= cost * (F.count("*") + 1)).alias("differs"))
        tested = tested.withColumn("size", F.lit(size - 1))
        contexts = tested if contexts is None else contexts.unionByName(tested)
        nexts = seen if nexts is None else nexts.unionByName(seen)
        shorter_p = seen.select("phrase", "p")

    contexts = materialize(contexts)
    held = contexts.where("differs").select("context", "size")
    for _ in range(longest - 1):
        ends = held.where("size > 1").select(_shorter("context").alias("context"), (F.col("size") - 1).alias("size"))
        held = held.unionByName(ends).distinct()
    held = materialize(contexts.join(held.select("context").distinct(), "context", "left_semi").select("context", "left"))
    stored = nexts.drop("left").join(held, "context").select(
        "phrase", (F.log10("p") - F.log10("shorter_p") - F.log10("left")).alias("value"))
    parts = stored.unionByName(held.select(F.col("context").alias("phrase"), F.log10("left").alias("value")))
    return parts.groupBy("phrase").agg(F.sum("value").alias("value"))


class FrequentSequences:
    """The values of the sequences above the lowest count that no more than `most` of them reach, as arrays."""

    def __init__(self, model: DataFrame, most: int):
        level = F.floor(F.log2("n") * 8)
        above = F.sum("sequences").over(Window.orderBy(F.desc("level")))
        levels = model.groupBy(level.alias("level")).agg(F.count("*").alias("sequences")).withColumn("above", above)
        least = levels.where(F.col("above") <= most).agg(F.min("level")).first()[0]
        rows = model.where(level >= (least if least is not None else 1 << 20)).toArrow()
        rows = rows.take(pa.array(np.argsort(rows["code"].to_numpy().view(np.uint64))))
        self.codes = rows["code"].to_numpy().view(np.uint64)
        self.phrases = rows["phrase"].combine_chunks()
        self.base = np.log10(rows["c"].to_numpy() + 0.5)
        self.value = rows["value"].to_numpy()

    def find(self, phrases: pa.Array, codes: np.ndarray) -> np.ndarray:
        """The place of each phrase, or -1."""
        if not len(self.codes):
            return np.full(len(codes), -1)
        place = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        likely = np.flatnonzero(self.codes[place] == codes)
        same = pc.equal(self.phrases.take(pa.array(place[likely])), phrases.take(pa.array(likely)))
        found = np.full(len(codes), -1)
        found[likely] = np.where(same.to_numpy(zero_copy_only=False), place[likely], -1)
        return found


def _score_part(texts: list[bytes], frequent: FrequentSequences, marks: Marks, longest: int) -> list[pa.Array]:
    """Per text the columns of `SCORED`: sums over frequent words and sequences, and the others that may count."""
    tokens = Tokens(texts, CHARACTERS)
    text_of = np.cumsum(tokens.is_break) - tokens.is_break
    place = frequent.find(tokens.distinct.cast(pa.binary()).cast(pa.string()), tokens.distinct_codes)[tokens.ids]
    found = place >= 0
    add_up = lambda at, weights=None: np.bincount(at, weights, minlength=len(texts)).astype(float)
    known, base = add_up(text_of[found]), add_up(text_of[found], frequent.base[place[found]])
    gain = add_up(text_of[found], frequent.value[place[found]])
    rare, rare_of = [tokens.phrases(np.flatnonzero(~found), 1)], [text_of[~found]]
    for size in range(2, longest + 2):
        starts = tokens.positions(size, None, last_may_break=True)
        codes = tokens.sequence_codes(size)
        starts = starts[marks.has(codes[starts])]
        phrases = tokens.phrases(starts, size)
        place = frequent.find(phrases, codes[starts])
        found = place >= 0
        gain += add_up(text_of[starts[found]], frequent.value[place[found]])
        rare.append(phrases.filter(pa.array(~found)))
        rare_of.append(text_of[starts[~found]])
    rare_of = np.concatenate(rare_of)
    offsets = np.r_[0, np.cumsum(add_up(rare_of))].astype(np.int32)
    lists = pa.ListArray.from_arrays(offsets, pa.concat_arrays(rare).take(pa.array(np.argsort(rare_of, kind="stable"))))
    return [pa.array(add_up(text_of).astype(np.int64)), pa.array(known.astype(np.int64)), pa.array(base), pa.array(gain), lists]


def score_texts(docs: DataFrame, is_training: Column, id_col: str = "doc_id", text_col: str = "text", longest: int = 2,
                min_count: int = 10, discount: float = 0.75, cost: float = 4.0) -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score), one row for each row of `docs`.

    The tree is learnt from the rows where `is_training` is true. `base_score` uses single words alone. Both scores are
    logarithms to the base of 10. The end of a text counts as a token.
    """
    spark = docs.sparkSession
    words, sequences = count_tree_sequences(docs.where(is_training).select(F.col(text_col).alias("text")), longest, min_count)
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    mass = total + 0.5 * (distinct + 1)
    values = grow_tree(words, sequences, (F.col("n") + 0.5) / mass, longest, discount, cost)
    counts = words.unionByName(sequences).join(values, "phrase", "left").where((F.col("size") == 1) | F.col("value").isNotNull())
    # c, the count of a single word, is NULL for longer sequences
    model = materialize(counts.select("phrase", "n", "code", "size", F.when(F.col("size") == 1, F.col("n")).alias("c"),
                                      F.coalesce("value", F.lit(0.0)).alias("value")))
    shared = spark.sparkContext.broadcast((FrequentSequences(model, FREQUENT), Marks(model.where("size > 1"))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, marks = shared.value
        for batch in batches:
            at = 0
            for part in chunks(batch["text"].cast(pa.binary())):
                columns = [batch["id"].slice(at, len(part)), *_score_part(part, frequent, marks, longest)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_tokens", "known", "base", "gain", "rare"])
                at += len(part)

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, {SCORED}"
    scored = materialize(texts.mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()))
    rare = scored.select("row", F.explode("rare").alias("phrase")).join(model, "phrase").groupBy("row").agg(
        F.count("c").alias("rare_known"), F.sum(F.log10(F.col("c") + 0.5)).alias("rare_base"), F.sum("value").alias("rare_gain"))
    joined = scored.drop("rare").join(rare, "row", "left")
    both = lambda name: F.col(name) + F.coalesce(F.col(f"rare_{name}"), F.lit(0))
    unknown = (F.col("n_tokens") - both("known")) * float(np.log10(0.5))
    base = both("base") + unknown - F.col("n_tokens") * float(np.log10(mass))
    return joined.select(F.col("id").alias(id_col), "n_tokens", both("known").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
                         base.alias("base_score"), (base + both("gain")).alias("score"))
