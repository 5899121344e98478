"""Operators that learn or approximate: recall, held-out accuracy, exact round trips and odd rows."""

import os
import re
import textwrap
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchlake.llm import jobs, language_id, license_scan, permutation_index, token_counts, toxicity
from pitchlake.llm.license_texts import ISC, MIT, full_texts
from pitchlake.sources.tables import read_table
from tests.llm.rows import ODD_TEXTS, documents, prose


def test_neighbours_are_mostly_the_nearest(spark, data_root):
    rows = read_table(spark, f"{data_root}/sf0.1", "embeddings").collect()
    ids, vectors = np.array([r["vec_id"] for r in rows]), np.array([r["embedding"] for r in rows], float)
    found = {}
    for r in jobs.nearest_embeddings(spark, f"{data_root}/sf0.1").collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    assert set(found) == {i for i in ids.tolist() if i % 20 == 0}
    hits = 0
    for query, mine in found.items():
        scores = vectors @ vectors[ids == query][0]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:20]
        hits += len({int(ids[i]) for i in order} & {v for v, _ in mine.values()})
        assert sorted(mine) == list(range(1, 21))
        assert [mine[k] for k in sorted(mine)] == sorted(mine.values(), key=lambda x: (-x[1], x[0]))
        by_id = dict(zip(ids.tolist(), scores))
        assert all(score == pytest.approx(by_id[v], abs=1e-12) for v, score in mine.values())
    assert hits / (20 * len(found)) >= 0.9


@pytest.mark.parametrize("spread", ["a few long", "smooth"])
def test_neighbours_among_vectors_of_spread_lengths(spark, spread):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(4000, 64))
    lengths = np.where(rng.random(4000) < 0.01, 100, 1) if spread == "a few long" else np.exp(2 * rng.normal(size=4000))
    vectors *= (lengths / np.linalg.norm(vectors, axis=1))[:, None]
    rows = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    found = permutation_index.nearest_neighbours(rows, F.col("vec_id") % 40 == 0, k=20).collect()
    scores = vectors[::40] @ vectors.T
    scores[np.arange(100), np.arange(0, 4000, 40)] = -np.inf
    nearest = {(40 * i, int(v)) for i, row in enumerate(scores) for v in np.argsort(-row)[:20]}
    assert len(nearest & {(r["query_id"], r["vec_id"]) for r in found}) / len(nearest) >= 0.95


def test_neighbours_of_odd_vectors(spark):
    same = [1.0, 2.0]
    rows = [(0, same), (20, same), (1, same), (2, same), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]), (6, [1.0]), (7, [None, 1.0]), (2, same), (8, [3.0, 3.0]), (None, same)]
    found = permutation_index.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, k=3, block_rows=2)
    assert [tuple(r) for r in found.orderBy("query_id", "rank").collect()] == [
        (0, 1, 8, 9.0), (0, 2, 1, 5.0), (0, 3, 2, 5.0), (20, 1, 8, 9.0), (20, 2, 0, 5.0), (20, 3, 1, 5.0)]


def test_toxic_words_are_learnt(spark):
    """The insults are made up for the test."""
    texts = [prose(i, 60) + (" you grobble snark" if i % 4 == 0 else "") for i in range(800)]
    docs = documents(spark, texts + ODD_TEXTS)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(800)] + [(0, 1), (801, None), (9999, 1)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, labels).select("doc_id", "toxicity", toxicity.held_out().alias("held_out")).collect()
    assert all(0 <= r["toxicity"] <= 1 for r in scored) and len(scored) == 800 + len(ODD_TEXTS)
    unseen = [r for r in scored if r["held_out"] and r["doc_id"] < 800]
    assert np.mean([(r["toxicity"] >= 0.5) == (r["doc_id"] % 4 == 0) for r in unseen]) > 0.95
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.where("toxicity = 'z'").count() == kept.count() < len(scored)


@pytest.mark.parametrize("labels", [[], [(i, None) for i in range(20)], [(i, 1) for i in range(900, 920)]])
def test_nothing_is_toxic_without_usable_labels(spark, labels):
    docs = documents(spark, [prose(i, 20) for i in range(20)] + ODD_TEXTS)
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    assert {r["toxicity"] for r in toxicity.score_toxicity(docs, labels).collect()} == {0.0}
    assert toxicity.drop_toxic(docs, labels).count() == docs.count()


def test_languages_of_held_out_documents(spark, data_root):
    docs = read_table(spark, f"{data_root}/sf0.1", "documents")
    found = jobs.languages(spark, f"{data_root}/sf0.1").join(docs.select("doc_id", "lang", "text"), "doc_id").collect()
    unseen = [r for r in found if r["held_out"] and r["lang"] and r["lang_pred"] != "und"]
    assert np.mean([r["lang"] == r["lang_pred"] for r in unseen]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in found)


def test_language_of_odd_texts(spark):
    docs = documents(spark, ["the cat and the dog " + prose(i, 5) for i in range(20)] + ODD_TEXTS)
    model = language_id.train_on_languages(docs)
    found = {r["text"]: r["language"]["name"] for r in language_id.identify_languages(docs, model).collect()}
    assert {t: found[t] for t in (None, "", " ", "1", "@", "é", "A")} == {None: "und", "": "und", " ": "und", "1": "und", "@": "und", "é": "en", "A": "en"}


def test_licenses(spark):
    changed = "Copyright (c) 2020 Nobody\n\n" + MIT.replace("sublicense", "sublicence").upper().replace(",", "")
    texts = [changed, f"intro\n{ISC}", "x\n  licensed under the apache licence version 2.0\ny", "Released under the MIT License", "Licensed under the", *ODD_TEXTS]
    found = {tuple(r) for r in license_scan.find_licenses(documents(spark, texts)).collect()}
    assert found == {(0, None, "MIT"), (2, 1, "Apache-2.0"), (3, 0, "MIT"), (3, None, "MIT")}


def test_whole_texts_of_common_licenses(spark):
    texts = full_texts()
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0"} <= set(texts)
    found = license_scan.find_licenses(documents(spark, list(texts.values()))).where("line is null")
    assert {(r["doc_id"], r["license"]) for r in found.collect()} == set(enumerate(texts))


def test_forms_of_one_license(spark):
    """The holders are made up for the test, but for the first."""
    body, bsd = MIT.partition("\n")[2], full_texts()["BSD-3-Clause"].partition("\n")[2]
    texts = [
        "Copyright Joyent, Inc. and other Node contributors.\n" + body, "The MIT License (MIT)\n\nCopyright (c) 2020 Nobody\n" + body,
        "BSD 3-Clause License\n\nCopyright 2020, Nobody\n" + bsd.replace("the University", "the copyright holder").replace("THE REGENTS", "THE COPYRIGHT HOLDERS"),
        full_texts()["GPL-2.0-only"].replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA  02111-1307  USA"),
    ]
    found = license_scan.find_licenses(documents(spark, texts)).where("line is null").collect()
    assert {(r["doc_id"], r["license"]) for r in found} == {(0, "MIT"), (1, "MIT"), (2, "BSD-3-Clause"), (3, "GPL-2.0-only")}


def test_spellings_of_several_words(spark):
    known = {"X": ["Fifty per cent of noncommercial copies"]}
    texts = ["fifty percent of non-commercial copies", "Fifty per\ncent of non\ncommercial copies"]
    assert {tuple(r) for r in license_scan.find_licenses(documents(spark, texts), known).collect()} == {(0, 0, "X"), (0, None, "X"), (1, None, "X")}


def test_line_breaks_do_not_matter():
    for name, text in full_texts().items():
        paragraphs = [p for p in re.split(r"\n\s*\n", text) if not re.search(r"copyright\s+(\(c\)|\[)", p, re.I)]
        whole = license_scan.canonical_words("\n\n".join(" ".join(p.split()) for p in paragraphs).encode())
        for width in range(20, 100):
            assert license_scan.canonical_words("\n\n".join(textwrap.fill(p, width, break_long_words=False) for p in paragraphs).encode()) == whole, (name, width)


@pytest.fixture(scope="module")
def ranks():
    return token_counts.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.mark.parametrize("rule", token_counts.RULES)
def test_section_tokens_add_up(spark, ranks, rule):
    import tiktoken

    encoding = tiktoken.Encoding("test", pat_str=token_counts.PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = documents(spark, ["one two\n\n\nthree <|endoftext|>", "été\n\n 東京\n", *ODD_TEXTS])
    for r in token_counts.count_section_tokens(docs, ranks, rule).collect():
        text = r["text"] or ""
        assert len(r["section_tokens"]) == text.count("\n") + 1
        assert sum(r["section_tokens"]) == len(encoding.encode_ordinary(text))


def test_long_white_space(ranks):
    import tiktoken

    plain = tiktoken.Encoding("test", pat_str=token_counts.PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder = token_counts.Encoder(ranks)
    for text in ("a" + " " * 5000 + "b", "a" + "\n" * 5000 + "b", " \t" * 3000, "a" + " " * 4096 + "\n!" + " " * 4097 + "1"):
        assert encoder.encode(text) == plain.encode_ordinary(text)
    assert encoder.token_bytes(" " * 1_000_000 + "x").sum() == 1_000_001


def test_tokens_across_boundaries():
    lengths, boundaries = np.array([2, 5, 1]), np.array([0, 3, 4])
    assert token_counts.attribute(lengths, boundaries, "first").tolist() == [0, 0, 2]
    assert token_counts.attribute(lengths, boundaries, "last").tolist() == [0, 2, 2]
    assert token_counts.attribute(lengths, boundaries, "most").tolist() == [0, 2, 2]


def test_languages_equal_plain_kernel_ridge_regression(spark):
    """With every training text a landmark, scores are those of the regression on the whole kernel matrix. Made-up languages of few letters."""
    draw = np.random.default_rng(5)
    letters = {f"l{i}": "abcdefghijklmnopqrstuvwxyz"[i % 13 : i % 13 + 8] for i in range(60)}
    rows = [(8 * i + j, name, "".join(draw.choice(list(alphabet + " "), 40))) for i, (name, alphabet) in enumerate(letters.items()) for j in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    names, matrix = language_id.train_on_languages(docs)
    train = [(lang, text) for doc_id, lang, text in rows if zlib.crc32(str(doc_id).encode()) % 5]
    flags = np.stack([language_id.ngram_presence(t.encode()) for _, _, t in rows]).astype(float)
    flags /= np.sqrt(flags.sum(axis=1, keepdims=True))
    known = flags[[zlib.crc32(str(r[0]).encode()) % 5 != 0 for r in rows]]
    target = np.array([[1.0 if lang == name else -1.0 for name in names] for lang, _ in train])
    plain = flags @ known.T @ np.linalg.solve(known @ known.T + 1e-3 * len(known) * np.eye(len(known)), target)
    assert names == sorted({lang for lang, _ in train})
    assert np.abs(flags @ matrix - plain).max() < 1e-3
