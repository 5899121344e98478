"""Prepare a training corpus from the documents of a data folder, one written stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchlake.llm import decontamination, line_dedup, simhash_dedup, source_mixing, toxicity
from pitchlake.operators.relational import materialize
from pitchlake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that a classifier trained on the labelled ones calls toxic."""
    return toxicity.drop_toxic(docs, read_table(spark, data_dir, "labels"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines found in ten documents or more; n_chars follows the text."""
    return line_dedup.cut_shared_lines(docs, min_documents=10)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash_dedup.keep_one_of_each_group(docs, shingle_words=3, max_bits=3)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold ten consecutive words of a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"), window=10)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents by source weight; `copies` says how often each is taken."""
    return source_mixing.keep_mixed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near-copy dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to what the one before it kept."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
