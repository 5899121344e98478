"""Phrases, text probabilities and clusters against plain versions, with odd rows among the inputs."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchlake.llm.centroid_clustering import cluster_vectors
from pitchlake.llm.collocations import mine_collocations
from pitchlake.llm.suffix_tree import score_texts
from tests.llm.rows import ODD_TEXTS, documents, prose

LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def plain_collocations(rows, longest, min_count, keep):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(zip(*[words[i:] for i in range(size)]))
    found = []
    for lang, f in counts.items():
        phrases = {p for p, n in f.items() if len(p) > 1 and n >= min_count}
        inner = {q[i:j] for q in phrases for i in range(len(q)) for j in range(i + 2, len(q) + 1) if j - i < len(q) and 100 * f[q] >= 80 * f[q[i:j]]}
        scored = []
        for p in phrases - inner:
            score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:keep], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("keep", [3, 2000])
def test_phrases_equal_a_plain_count(spark, keep):
    """A small `keep` leaves most phrases ungrown; the result must be the same."""
    texts = [prose(i, 300, vocabulary=12) + (" New York, state of New York state of" * (i % 3)) for i in range(60)]
    docs = documents(spark, texts + ODD_TEXTS).withColumn("lang", F.when(F.col("doc_id") % 3 > 0, F.element_at(F.array(F.lit("en"), F.lit("fr")), (F.col("doc_id") % 3).cast("int"))))
    rows = [(r["lang"], r["text"]) for r in docs.collect()]
    found = mine_collocations(docs, min_count=5, keep=keep).collect()
    assert sorted(map(tuple, found)) == plain_collocations(rows, 4, 5, keep)


def test_phrases_of_nothing(spark):
    assert mine_collocations(documents(spark, ["a b"]).limit(0)).collect() == []
    assert mine_collocations(documents(spark, ["a b", None])).collect() == []


def plain_tree_scores(texts, learn, longest, min_count, discount=0.75, cost=4.0):
    """The definition word by word: each is looked up in its longest held context."""
    words = [[w for w in re.split(r"[\x20\x09-\x0D]+", (t or "").translate(LOWER)) if w] + ["\n"] for t in texts]
    f = Counter(tuple(w[j : j + m]) for w, use in zip(words, learn) if use for m in range(1, longest + 2) for j in range(len(w) - m + 1))
    single = {p[0]: n for p, n in f.items() if len(p) == 1}
    total, mass = sum(single.values()), sum(single.values()) + 0.5 * (len(single) + 1)
    after = defaultdict(dict)
    for p, n in f.items():
        if len(p) > 1 and n >= min_count:
            after[p[:-1]][p[-1]] = n
    left = {s: 1 - sum(n - discount for n in q.values()) / f[s] for s, q in after.items()}

    def chance(word, context):
        if not context:
            return (single.get(word, 0) + 0.5) / mass
        if context not in after:
            return chance(word, context[1:])
        seen = after[context].get(word)
        return (seen - discount if seen else 0) / f[context] + left[context] * chance(word, context[1:])

    held = set()
    for s, q in after.items():
        gain = sum(n * math.log(chance(w, s) / chance(w, s[1:])) for w, n in q.items()) + (f[s] - sum(q.values())) * math.log(left[s])
        if gain >= cost * (len(q) + 1):
            held |= {s[k:] for k in range(len(s))}
    scores = []
    for w in words:
        contexts = [max((tuple(w[j - k : j]) for k in range(min(j, longest) + 1) if k == 0 or tuple(w[j - k : j]) in held), key=len) for j in range(len(w))]
        scores.append((len(w), sum(x in single for x in w), total, sum(math.log10(chance(x, ())) for x in w),
                       sum(math.log10(chance(x, s)) for x, s in zip(w, contexts))))
    return scores, held


@pytest.mark.parametrize("longest", [1, 3])
def test_text_probabilities_equal_the_definition(spark, monkeypatch, longest):
    monkeypatch.setattr("pitchlake.llm.suffix_tree.FREQUENT", 40)  # so that both ways of looking up values are used
    refrain = " we row the boat and then we row the boat home"
    texts = [prose(i, 80, vocabulary=60) + refrain * (i % 4) for i in range(120)] + ODD_TEXTS
    found = {r["doc_id"]: r for r in score_texts(documents(spark, texts), F.col("doc_id") % 5 != 1, longest=longest, min_count=4).collect()}
    expected, held = plain_tree_scores(texts, [i % 5 != 1 for i in range(len(texts))], longest, 4)
    assert len(held) > 5 and len(found) == len(texts)
    for i, want in enumerate(expected):
        assert tuple(found[i])[1:4] == want[:3]
        assert tuple(found[i])[4:] == pytest.approx(want[3:], rel=1e-9, abs=1e-6)
    unseen = [i for i in range(120) if i % 5 == 1 and i % 4]
    assert sum(found[i]["score"] for i in unseen) > sum(found[i]["base_score"] for i in unseen)


def test_text_probabilities_without_training_rows(spark):
    rows = score_texts(documents(spark, ["a b", None]), F.lit(False)).orderBy("doc_id").collect()
    assert [(r["n_tokens"], r["n_known"], r["train_tokens"], r["score"]) for r in rows] == [(3, 0, 0, 0.0), (1, 0, 0, 0.0)]
    assert score_texts(documents(spark, ["a"]).limit(0), F.lit(True)).collect() == []


def plain_clusters(rows, clusters, rounds):
    kept = sorted((i, [math.floor(1024 * float(x)) for x in v]) for i, v in rows)
    x = np.array([v for _, v in kept], np.int64)
    first = sorted(range(len(kept)), key=lambda j: hashlib.sha256(f"3:{kept[j][0]}".encode()).hexdigest())[:clusters]
    centroids = x[first]
    for turn in range(rounds + 1):
        apart = ((x[:, None] - centroids[None]) ** 2).sum(axis=2)
        nearest, distance = apart.argmin(axis=1), apart.min(axis=1)
        if turn < rounds:
            centroids = np.array([x[nearest == c].sum(axis=0) // (nearest == c).sum() if (nearest == c).any() else centroids[c] for c in range(len(centroids))])
    return [(kept[j][0], c, d, distance[nearest == c].sum(), distance.sum(), centroids[c].tolist()) for j, (c, d) in enumerate(zip(nearest, distance))]


@pytest.mark.parametrize("rows", [5, 400])
def test_clusters_equal_plain_k_means(spark, rows):
    rng = np.random.default_rng(7)
    vectors = (rng.normal(size=(rows, 6)) + 3 * rng.integers(0, 4, (rows, 1))).tolist()
    vectors[3:5] = [vectors[0], [100000.0] * 6]
    odd = [(-1, None), (-2, [1.0]), (-3, [None] + [1.0] * 5), (-4, [float("nan")] * 6), (-5, [float("inf")] * 6)]
    table = spark.createDataFrame([(i, v, 0) for i, v in [*enumerate(vectors), *odd]], "vec_id long, embedding array<double>, cluster int").repartition(3)
    found = cluster_vectors(table, clusters=8, rounds=4, components=6, leading=2).collect()
    assert sorted(map(tuple, found)) == plain_clusters(enumerate(vectors), 8, 4)
    assert cluster_vectors(table.where("vec_id < 0"), components=6).collect() == []
