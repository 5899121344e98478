"""Find each language's strongest phrases by best-first branch and bound.

A phrase of several words is scored where it is weakest: of all ways to cut it in
two, the one in which the whole is rarest among its parts counts. A phrase that
nearly always occurs inside a longer one is dropped.

Counting every long phrase of a large corpus is not needed. No phrase that starts
with P can score higher than bound(P) = 2000000 * f(P) / (f(first word) + f(P)), and
the same holds from its end with the last word. Growth therefore goes best first:
phrases grow by a word only while their bound reaches a threshold, which is set per
language. All phrases that score at or above it then are known, together with the
longer ones that could drop them. A language is settled when enough of them survive,
or when nothing was left out; others are grown further with a lower threshold.

NULL texts are empty, NULL languages are `und`. Repeated rows count each time.
Words are separated by spaces and tabs and never joined across . , ; : ! ? or a line's end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.llm.ngrams import Accept, Marks, character_table, count_sequences
from pitchlake.operators.relational import materialize, top_k_per_group

CHARACTERS = character_table(spaces=b"\t", breaks=b".,;:!?\n\x0b\x0c\r")
SCALE = 2_000_000
#: Scores are counted in this many bins of equal width to find a threshold.
BINS = 1000


def _ratio(whole: Column, parts: Column) -> Column:
    """floor(SCALE * whole / parts), exact also where the product passes 64 bits."""
    exact = "decimal(20,0)"
    return F.call_function("div", whole.cast(exact) * F.lit(SCALE).cast(exact), parts.cast(exact)).cast("long")


def _words(phrase: Column, n: Column | int) -> Column:
    """The first `n` words of a phrase, or its last -n."""
    return F.substring_index(phrase, " ", n) if isinstance(n, int) else F.call_function("substring_index", phrase, F.lit(" "), n)


def score_phrases(phrases: DataFrame, parts: DataFrame) -> DataFrame:
    """(family, phrase, size, a, l, r, score) of the phrases all of whose parts are among `parts`."""
    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")
    cuts = phrases.select("family", "phrase", "size", F.col("n").alias("a"), cut)
    cuts = cuts.withColumns({"first": _words(F.col("phrase"), F.col("k")), "rest": _words(F.col("phrase"), F.col("k") - F.col("size"))})
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(parts.select("family", F.col("phrase").alias(part), F.col("n").alias(count)), ["family", part])
    scored = cuts.withColumn("score", _ratio(F.col("a"), F.col("l") + F.col("r")))
    weakest = F.min_by(F.struct("l", "r", "score"), F.struct("score", "k")).alias("cut")
    best = scored.groupBy("family", "phrase", "size").agg(F.first("a").alias("a"), F.count("*").alias("cuts"), weakest)
    return best.where(F.col("cuts") == F.col("size") - 1).select("family", "phrase", "size", "a", "cut.*")


def drop_contained(scored: DataFrame, counts: DataFrame, share: int) -> DataFrame:
    """The scored phrases that no longer one holds in `share` percent of their occurrences or more.

    One word more is enough to look at: a still longer phrase is no more frequent than the one between.
    """
    longer = counts.where("size > 2")
    inner = F.array(_words(F.col("phrase"), F.col("size") - 1), _words(F.col("phrase"), 1 - F.col("size")))
    held = longer.select("family", F.explode(inner).alias("phrase"), "n").groupBy("family", "phrase").agg(F.max("n").alias("held"))
    joined = scored.join(held, ["family", "phrase"], "left")
    return joined.where(F.col("held").isNull() | (F.col("held") * 100 < F.col("a") * share)).drop("held")


def _thresholds(scored: DataFrame, wanted: int) -> DataFrame:
    """(family, least): a score that about `wanted` of the family's phrases reach, or 0 if it has no more than that."""
    width = SCALE // 2 // BINS
    bins = scored.groupBy("family", (F.col("score") / width).cast("int").alias("bin")).agg(F.count("*").alias("n"))
    above = F.sum("n").over(Window.partitionBy("family").orderBy(F.desc("bin")))
    reached = bins.withColumn("above", above).where(F.col("above") >= wanted)
    highest = reached.groupBy("family").agg((F.max("bin") * width).cast("long").alias("least"))
    return scored.select("family").distinct().join(highest, "family", "left").fillna(0, ["least"])


def _grow(texts: DataFrame, phrases: DataFrame, words: DataFrame, least: DataFrame, size: int, min_count: int, all_known: bool) -> DataFrame:
    """Frequent phrases one word longer than `phrases`, of those whose bound from either end reaches the threshold."""
    open_ends = phrases.join(least, "family")
    for end, n in (("start", 1), ("end", -1)):
        word = words.select("family", F.col("phrase").alias(f"{end}_word"), F.col("n").alias(f"{end}_n"))
        open_ends = open_ends.withColumn(f"{end}_word", _words(F.col("phrase"), n)).join(word, ["family", f"{end}_word"])
    open_ends = materialize(open_ends.select(
        "code", *[(_ratio(F.col("n"), F.col(f"{end}_n") + F.col("n")) >= F.col("least")).alias(end) for end in ("start", "end")]))
    spark = texts.sparkSession
    starts = spark.sparkContext.broadcast(Marks(open_ends.where("start")))
    ends = spark.sparkContext.broadcast(Marks(open_ends.where("end")))
    frequent = spark.sparkContext.broadcast(Marks(phrases)) if all_known else None

    def accept(without_last, without_first):
        grown = starts.value.has(without_last) | ends.value.has(without_first)
        return grown & frequent.value.has(without_last) & frequent.value.has(without_first) if frequent else grown

    return _count(texts, size, min_count, accept)


def _count(texts: DataFrame, size: int, min_count: int, accept: Accept) -> DataFrame:
    return materialize(count_sequences(texts, size, CHARACTERS, min_count, accept).withColumn("size", F.lit(size)))


def mine_collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 4, min_count: int = 30,
                      keep: int = 2000, contained: int = 80) -> DataFrame:
    """Each language's `keep` best phrases of 2 to `longest` words: lang, rank, phrase, a, l, r, n, score.

    a counts the phrase, l and r its two parts at the weakest cut, n all words of the language. Only phrases that
    occur `min_count` times take part. Order: score and a from the largest, then the phrase by its bytes.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("family"), F.col(text_col).alias("text"))
    all_words = materialize(count_sequences(texts, 1, CHARACTERS))
    totals = all_words.groupBy("family").agg(F.sum("n").alias("total"))
    words = all_words.where(F.col("n") >= min_count).withColumn("size", F.lit(1))
    known = docs.sparkSession.sparkContext.broadcast(Marks(words))
    both = lambda without_last, without_first: known.value.has(without_last) & known.value.has(without_first)
    pairs = _count(texts, 2, min_count, both)

    scored_pairs = materialize(score_phrases(pairs, words))
    settled, wanted = None, 4 * keep
    while True:
        least = materialize(_thresholds(scored_pairs, wanted))
        found = [words, pairs]
        for size in range(3, longest + 1):
            found.append(_grow(texts, found[-1], words, least, size, min_count, all_known=size == 3))
        counts = found[0]
        for more in found[1:]:
            counts = counts.unionByName(more)
        longer = score_phrases(counts.where("size > 2"), counts).unionByName(scored_pairs)
        reached = longer.join(least, "family").where(F.col("score") >= F.col("least"))
        kept = materialize(drop_contained(reached, counts, contained))
        enough = kept.groupBy("family").agg(F.count("*").alias("kept"))
        done = least.join(enough, "family", "left").where((F.col("least") == 0) | (F.col("kept") >= keep)).select("family")
        done = materialize(done)
        part = kept.join(done, "family", "left_semi").drop("least")
        settled = part if settled is None else settled.unionByName(part)
        pairs, scored_pairs = (df.join(done, "family", "left_anti") for df in (pairs, scored_pairs))
        if scored_pairs.isEmpty():
            break
        texts, wanted = texts.join(done, "family", "left_anti"), 8 * wanted

    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    best = top_k_per_group(settled, ["family"], order, keep).join(totals, "family")
    return best.select(F.col("family").alias("lang"), F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
                       F.col("total").alias("n"), "score")
