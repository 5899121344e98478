"""Jobs over a folder of tables: each takes (spark, data_dir) and returns one result for every row of its table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.llm import (
    centroid_clustering,
    collocations,
    decontamination,
    language_id,
    license_scan,
    line_dedup,
    permutation_index,
    personal_data,
    simhash_dedup,
    source_mixing,
    suffix_tree,
    token_counts,
    toxicity,
)
from pitchlake.sources.tables import read_table


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    return permutation_index.nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    return source_mixing.mix_sources(read_table(spark, data_dir, "documents")).drop("source")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages of ten words or more in every document."""
    docs, benchmark = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    marked = decontamination.mark_passages(docs.select("doc_id", "text"), benchmark, window=10)
    found = F.col("passages.matches")
    items = F.array_sort(F.transform(found, lambda m: m["item_id"].cast("string")))
    return marked.select(
        "doc_id", "passages.n_words", "passages.n_hit", F.size(found).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("passages.n_hit") > 0).alias("contaminated"),
        F.coalesce(F.array_max(F.transform(found, lambda m: m["length"])), F.lit(0)).alias("longest_match"),
    )


def drop_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's lines left after those found in ten documents or more are dropped."""
    kept = line_dedup.drop_shared_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"), min_documents=10)
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return kept.select("doc_id", "line_stats.n_lines", "line_stats.n_dropped", digest)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base_spans", 256).alias("base_sha256"), "spans", "n_added")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from the labels of four fifths of the ids."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, read_table(spark, data_dir, "labels"))
    return scored.select("doc_id", toxicity.held_out().alias("held_out"), F.col("toxicity").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known licence texts and notices in all documents."""
    return license_scan.find_licenses(read_table(spark, data_dir, "documents"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from the languages given for four fifths of the ids."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = language_id.identify_languages(docs.select("doc_id", "text"), language_id.train_on_languages(docs))
    return found.select("doc_id", toxicity.held_out().alias("held_out"), F.col("language.name").alias("lang_pred"), "language.score")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    groups = simhash_dedup.near_copy_components(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def line_token_counts(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document and of each of its lines, with the vocabulary file's ranks."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counted = token_counts.count_section_tokens(docs, token_counts.read_ranks(path))
    total = F.aggregate("section_tokens", F.lit(0).cast("long"), lambda n, x: n + x)
    return counted.select("doc_id", total.alias("n_tokens"), "section_tokens")


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is under a suffix tree learnt from four fifths of the ids, and under single words alone."""
    fifth = F.crc32(F.col("doc_id").cast("string")) % 5
    scored = suffix_tree.score_texts(read_table(spark, data_dir, "documents"), fifth != 1)
    return scored.select("doc_id", (fifth == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def strongest_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two to four words of each language."""
    return collocations.mine_collocations(read_table(spark, data_dir, "documents"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k-means cluster of every embedding, the distances summed up, and a digest of its centroid."""
    found = centroid_clustering.cluster_vectors(read_table(spark, data_dir, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest)
