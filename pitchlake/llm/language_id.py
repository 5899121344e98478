"""Identify a text's language with string kernels and kernel ridge regression.

The kernel is a blended spectrum: two texts are as close as the share of
character n-grams (1 to 4 bytes of UTF-8) that both hold, presence only. A
Nyström approximation spans the kernel by landmark texts, and one ridge
regression per language separates it from the rest. Because the kernel is an
inner product, landmarks and coefficients fold into one matrix, and a batch of
texts is scored by one matrix product.

Texts that are NULL or have no letter are `und` with score 0. NULL languages are never learnt.
Of languages with equal scores, the first by name is taken. Repeated rows are scored each, an empty
table gives no rows, and without training rows every language is `und`. Texts are read whole.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.toxicity import held_out
from pitchlake.llm.words import WORD_BYTES
from pitchlake.operators.relational import bounded_broadcast, materialize, top_k_per_group

SLOTS = 1 << 14
LONGEST = 4
# Largest number of training ids that is broadcast.
MAX_BROADCAST_IDS = 5_000_000
LETTER = re.compile(rb"[A-Za-z]")


def has_letter(text: bytes | None) -> bool:
    if not text:
        return False
    return bool(LETTER.search(text)) or any(map(str.isalpha, text.decode("utf-8", "ignore")))


def ngram_presence(text: bytes | None) -> np.ndarray:
    """A flag per hash slot: whether the text has one of the slot's n-grams. Other characters than letters and digits are one space."""
    data = np.frombuffer(b" " + b" ".join((text or b"").translate(WORD_BYTES).split()) + b" ", np.uint8).astype(np.uint32)
    seen, code = np.zeros(SLOTS, bool), data
    for n in range(1, LONGEST + 1):
        seen[(code * np.uint32(0x9E3779B1) + np.uint32(n * 0x85EBCA6B & 0xFFFFFFFF)) >> np.uint32(18)] = True
        if len(data) <= n:
            break
        code = (code[:-1] << np.uint32(8)) | data[n:]
    return seen


def _unit_rows(flags: np.ndarray) -> np.ndarray:
    return flags / np.sqrt(np.maximum(flags.sum(axis=1, keepdims=True), 1))


def _unpack(flags: list[bytes]) -> np.ndarray:
    return _unit_rows(np.unpackbits(np.frombuffer(b"".join(flags), np.uint8).reshape(len(flags), -1), axis=1).astype(np.float64))


def kernel_sums(rows: DataFrame, chosen: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray], int]:
    """What the regression needs of the training rows: kernel products summed over all rows, kernel rows summed per language, and their number.

    Tasks add up their own rows first, so the sums grow with landmarks and languages, not with rows.
    """
    shared = rows.sparkSession.sparkContext.broadcast(chosen)

    def of_task(batches):
        products, languages, n = np.zeros((len(shared.value),) * 2), {}, 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                kernel, n = _unpack(part["flags"].to_pylist()) @ shared.value.T, n + part.num_rows
                products += kernel.T @ kernel
                names, place = np.unique(np.array(part["lang"].to_pylist(), object), return_inverse=True)
                sums = np.zeros((len(names), kernel.shape[1]))
                np.add.at(sums, place, kernel)
                for name, total in zip(names, sums):
                    languages[name] = languages.get(name, 0) + total
        if n:
            keys = [(None, i) for i in range(len(products))] + [(name, 0) for name in languages]
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([k[0] for k in keys], pa.string()), "place": pa.array([k[1] for k in keys], pa.int32()),
                "sums": pa.array([v.tobytes() for v in [*products, *languages.values()]], pa.binary()), "n": pa.array([n] + [0] * (len(keys) - 1), pa.int64())})

    def add_up(table: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(v) for v in table["sums"].to_pylist()], axis=0)
        return table.slice(0, 1).set_column(2, "sums", pa.array([total.tobytes()], pa.binary())).set_column(3, "n", pa.array([sum(table["n"].to_pylist())], pa.int64()))

    schema = "lang string, place int, sums binary, n long"
    found = rows.select("lang", "flags").mapInArrow(of_task, schema).groupBy("lang", "place").applyInArrow(add_up, schema).collect()
    products = np.stack([np.frombuffer(r["sums"]) for r in sorted((r for r in found if r["lang"] is None), key=lambda r: r["place"])])
    return products, {r["lang"]: np.frombuffer(r["sums"]) for r in found if r["lang"] is not None}, sum(r["n"] for r in found)


def train_on_languages(docs: DataFrame, per_language: int = 256, landmarks: int = 512, ridge: float = 1e-3) -> tuple[list[str], np.ndarray]:
    """Sorted language names and the (slots, languages) matrix that scores a unit row of n-gram flags.

    Learns from at most `per_language` documents of each language that aren't held out, chosen by a hash of the id.
    They stay on the executors. The driver holds the landmarks, 2 KB each, and a column of the matrix per language.
    """

    @F.arrow_udf("binary")
    def flags(texts: pa.Array) -> pa.Array:
        return pa.array([np.packbits(ngram_presence(t.as_py())).tobytes() for t in texts], pa.binary())

    usable = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out()).select("doc_id", "lang")
    chosen_ids = top_k_per_group(usable, ["lang"], [F.xxhash64("doc_id"), F.col("doc_id")], per_language).select("doc_id").distinct()
    sample = docs.select("doc_id", "lang", "text").join(bounded_broadcast(chosen_ids, MAX_BROADCAST_IDS), "doc_id").where("lang is not null and text is not null")
    rows = materialize(sample.select("doc_id", "lang", flags(F.col("text").cast("binary")).alias("flags")))
    marks = [bytes(r["flags"]) for r in rows.orderBy(F.xxhash64("doc_id", F.lit("landmark")), "doc_id", "lang", "flags").limit(landmarks).collect()]
    if not marks:
        return ["und"], np.zeros((SLOTS, 1), np.float32)
    chosen = _unpack(marks)
    products, languages, n = kernel_sums(rows, chosen)
    names = sorted(languages)
    # Each language's rows count 1 and all others -1.
    of_language = np.stack([languages[name] for name in names], axis=1)
    target = 2 * of_language - of_language.sum(axis=1, keepdims=True)
    normal = products + ridge * n * (chosen @ chosen.T) + 1e-8 * np.eye(len(chosen))
    return names, (chosen.T @ np.linalg.solve(normal, target)).astype(np.float32)


def identify_languages(docs: DataFrame, model: tuple[list[str], np.ndarray], text_col: str = "text") -> DataFrame:
    """Add `language`, a struct of the predicted name and its score from 0 to 1; a column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<name: string, score: double>")
    def identify(texts: pa.Array) -> pa.Array:
        names, matrix = shared.value
        found, scores = [], []
        for i in range(0, len(texts), 256):
            part = texts[i : i + 256].to_pylist()
            margins = _unit_rows(np.stack([ngram_presence(t) for t in part]).astype(np.float32)) @ matrix
            best = margins.argmax(axis=1)
            for text, at, margin in zip(part, best.tolist(), margins.max(axis=1).tolist()):
                known = has_letter(text)
                found.append(names[at] if known else "und")
                scores.append(min(1.0, max(0.0, (margin + 1) / 2)) if known else 0.0)
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores, pa.float64())], ["name", "score"])

    return docs.withColumn("language", identify.asNondeterministic()(F.col(text_col).cast("binary")))
