"""Each operator against a plain version of its definition, on small and odd rows and on whole test tables."""

import hashlib
import itertools
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from pitchlake.llm import decontamination, jobs, line_dedup, personal_data, simhash_dedup, source_mixing
from pitchlake.sources.tables import read_table
from tests.llm.rows import ODD_TEXTS, documents, prose

SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


@pytest.fixture(params=["built", "sf0.01", "odd"])
def docs(request, spark, data_root):
    if request.param == "built":
        shared = ["Shared line one.", "  shared LINE one. ", "été"]
        texts = [prose(i, 30 + i) + "\n" + shared[i % 3] for i in range(60)]
        return documents(spark, texts + texts[:5] + ODD_TEXTS)
    return read_table(spark, f"{data_root}/{request.param}", "documents")


def test_shared_lines(docs):
    rows = docs.select("doc_id", "text").collect()
    keys = lambda t: [line.strip(SPACE).translate(LOWER) for line in (t or "").split("\n")]
    in_docs = Counter(k for r in rows for k in set(keys(r["text"])) if k)
    found = by_id(line_dedup.drop_shared_lines(docs, min_documents=10))
    assert len(found) == len(rows)
    for r in rows:
        lines = (r["text"] or "").split("\n")
        kept = [x for x, k in zip(lines, keys(r["text"])) if in_docs[k] < 10]
        mine = found[r["doc_id"]]
        assert (mine["line_stats"]["n_lines"], mine["line_stats"]["n_dropped"]) == (len(lines), len(lines) - len(kept))
        assert mine["text"] == ("\n".join(kept) if len(kept) < len(lines) else r["text"])


def test_shared_lines_in_several_passes(spark, monkeypatch):
    docs = documents(spark, ["\n".join(f"line {j}" for j in range(i % 7, 300)) for i in range(12)])
    once = by_id(line_dedup.drop_shared_lines(docs, 10))
    monkeypatch.setattr(line_dedup, "KEYS_PER_SHARD", 40)
    monkeypatch.setattr(line_dedup, "SHARDS_PER_PASS", 3)
    assert by_id(line_dedup.drop_shared_lines(docs, 10)) == once


def test_perfect_hash_is_minimal_and_exact():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 2**63, (2, 5000)).astype(np.uint64)
    index = line_dedup.PerfectHash.build(keys[0], keys[1], np.arange(1, 5001))
    assert sorted(index.lookup(*keys)) == list(range(1, 5001))
    assert len(index.counts) == 5000
    assert not index.lookup(keys[1], keys[0]).any()


def plain_simhash(text):
    words = [w for w in re.split(f"[{SPACE}]+", (text or "").translate(LOWER)) if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """doc_id -> smallest doc_id reachable over fingerprints at most three bits apart."""
    distinct = np.array(sorted(set(prints.values())), np.uint64)
    label = {int(p): int(p) for p in distinct}

    def root(x):
        while label[x] != x:
            x = label[x]
        return x

    for i, p in enumerate(distinct):
        for q in distinct[i + 1 :][np.bitwise_count(distinct[i + 1 :] ^ p) <= 3]:
            label[root(int(p))] = root(int(q))
    first = {}
    for doc, p in prints.items():
        first[root(p)] = min(first.get(root(p), doc), doc)
    return {doc: first[root(p)] for doc, p in prints.items()}


def test_simhash_groups(docs):
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    prints = {i: plain_simhash(t) for i, t in texts.items()}
    found = by_id(simhash_dedup.near_copy_components(docs))
    assert {i: r["fp"] % 2**64 for i, r in found.items()} == prints
    assert {i: r["component_id"] for i, r in found.items()} == plain_components(prints)


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_links_connect_dense_and_sparse_fingerprints(spark, max_bits):
    """Around one centre lie more fingerprints than a small group holds, among them ones that differ inside one block only."""
    rng = np.random.default_rng(max_bits)
    centre = int(rng.integers(0, 2**63))
    near = {centre ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 7), replace=False)) for _ in range(900)}
    block = {centre ^ (a << 50) ^ (b << 3) for a, b in itertools.product(range(16), range(64))}
    far = {int(x) for x in rng.integers(0, 2**63, 300)}
    chain = {(1 << 40) ^ ((1 << i) - 1) for i in range(0, 40, max(1, max_bits))}
    values = np.array(sorted(near | block | far | chain), np.uint64)
    df = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fp long")
    links = np.array([tuple(r) for r in simhash_dedup.fingerprint_links(df, max_bits).collect()], np.int64).reshape(-1, 2).view(np.uint64)
    assert (np.bitwise_count(links[:, 0] ^ links[:, 1]) <= max_bits).all()

    def components(pairs):
        label = {int(v): int(v) for v in values}

        def root(x):
            while label[x] != x:
                label[x] = x = label[label[x]]
            return x

        for a, b in pairs:
            label[max(root(int(a)), root(int(b)))] = min(root(int(a)), root(int(b)))
        return [root(int(v)) for v in values]

    close = np.argwhere(np.triu(np.bitwise_count(values[:, None] ^ values[None, :]) <= max_bits, 1))
    assert components(links) == components(values[close])


def test_one_document_of_each_group_stays(spark):
    text = prose(1, 80)
    docs = documents(spark, [text, text, None, "", "other words here now", text.upper()])
    again = docs.unionByName(docs).unionByName(docs.limit(1).withColumn("doc_id", F.lit(None).cast("long")))
    kept = simhash_dedup.keep_one_of_each_group(again)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect() if r["doc_id"] is not None) == [0, 2, 4]
    assert kept.where("doc_id is null").count() == 1


def plain_passages(texts, items, size=10):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words = lambda t: word.findall((t or "").translate(LOWER))
    windows = defaultdict(set)
    for item, text in items:
        own = words(text)
        n = min(size, len(own))
        for i in range(len(own) - n + 1 if own else 0):
            windows[tuple(own[i : i + n])].add(item)
    lengths, out = {len(w) for w in windows}, {}
    for doc, text in texts.items():
        own, hit, found = words(text), set(), set()
        for n in lengths:
            for i in range(len(own) - n + 1):
                if (w := tuple(own[i : i + n])) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[w]
        out[doc] = (len(own), len(hit), found)
    return out


def check_passages(docs, benchmark):
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    expected = plain_passages(texts, [(r["item_id"], r["text"]) for r in benchmark.collect()])
    found = by_id(decontamination.mark_passages(docs, benchmark))
    mine = {i: (p["n_words"], p["n_hit"], {m["item_id"] for m in p["matches"]}) for i, r in found.items() for p in [r["passages"]]}
    assert mine == expected
    assert all(len(r["passages"]["matches"]) == len({m["item_id"] for m in r["passages"]["matches"]}) for r in found.values())
    return found


def test_benchmark_passages_in_tables(spark, data_root):
    for folder in ("sf0.01", "odd"):
        found = check_passages(*(read_table(spark, f"{data_root}/{folder}", t) for t in ("documents", "benchmark")))
        assert any(r["passages"]["n_hit"] for r in found.values())


@pytest.mark.parametrize("bytes_per_pass", [8 << 20, 40])
def test_benchmark_passages_in_built_rows(spark, monkeypatch, bytes_per_pass):
    monkeypatch.setattr(decontamination, "ITEM_BYTES_PER_PASS", bytes_per_pass)
    item = prose(7, 25)
    items = [(1, item), (2, "w1 w2"), (3, None), (4, ""), (5, "word " * 12), (1, prose(8, 12)), (6, "w3"), (7, item)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = [prose(i, 200, 30) for i in range(20)] + [prose(1, 9) + " " + item.upper() + " w5 " + " ".join(item.split()[:14]), item, *ODD_TEXTS]
    found = check_passages(documents(spark, texts), benchmark)
    longest = {m["item_id"]: (m["start"], m["length"]) for m in found[20]["passages"]["matches"]}
    assert longest[1] == longest[7] == (9, 25)
    clean = decontamination.drop_contaminated(documents(spark, texts), benchmark)
    assert {r["doc_id"] for r in clean.collect()} == {i for i, r in found.items() if not r["passages"]["n_hit"]}


@pytest.mark.parametrize("bytes_per_pass", [8 << 20, 400])
def test_plan_does_not_grow_with_the_benchmark(spark, monkeypatch, capsys, bytes_per_pass):
    monkeypatch.setattr(decontamination, "ITEM_BYTES_PER_PASS", bytes_per_pass)
    docs, sizes = documents(spark, [prose(i, 40) for i in range(5)]), []
    for n in (9, 40):
        benchmark = spark.createDataFrame([(700_000 + i, prose(i, 20)) for i in range(n)], "item_id long, text string")
        decontamination.mark_passages(docs, benchmark).explain()
        plan = capsys.readouterr().out
        assert "700001" not in plan
        sizes.append(plan.count("ArrowEvalPython"))
    assert sizes[0] == sizes[1] == 1


def plain_base_spans(text):
    text = text or ""

    def luhn(d):
        return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0

    digits = lambda s: re.sub("[^0-9]", "", s)
    needed = ["@", ".", "", "+"]  # plain patterns take quadratic time on long runs that can't match
    kinds = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    ]
    spans = [(m.start(), k, m.end()) for k, (p, ok) in enumerate(kinds) if needed[k] in text for m in re.finditer(p, text) if ok(m[0])]
    return ",".join(f"{personal_data.KINDS[k]}:{a}:{b}" for a, k, b in sorted(spans))


#: Made up for this test: none of these belongs to anyone.
PRIVATE = [
    "mail é a.b@c.de_f@g.hi and x@y.zz@w.vv. or @a.b a@b a@b.c.", "1.2.3.4.5.6.7.8 and 12345.1.2.3 256.1.1.1 001.002.003.004",
    "4111 1111 1111 1111, 4111-1111-1111-1112 4111  1111 1111 1111 5500000000000004-", "+1 (988) 555-2485. +12 +1 2 3 4 5 6 7 8 9-- +123456789012345678",
    "call (988) 555-2485 or 555-867-5309", "write to joe (at) mail (dot) com", "a@b" + ".c" * 20000, "1 " * 30000, "1" * 100000, "1." * 20000, "😀 +49 30 1234567 x@y.de",
]


def test_personal_data(spark, data_root):
    built = documents(spark, PRIVATE + ODD_TEXTS)
    for docs in (built, *(read_table(spark, f"{data_root}/{f}", "documents") for f in ("sf0.01", "odd"))):
        found = by_id(personal_data.find_personal_data(docs))
        for r in docs.collect():
            mine = found[r["doc_id"]]
            assert mine["base_spans"] == plain_base_spans(r["text"])
            base, spans = (set(filter(None, mine[c].split(","))) for c in ("base_spans", "spans"))
            assert base <= spans and len(spans) == len(base) + mine["n_added"]
            assert [sum(s.startswith(k) for s in base) for k in personal_data.KINDS] == [mine[f"n_{k}"] for k in personal_data.KINDS]


def test_added_spans_are_the_likely_ones(spark):
    """Numbers and addresses are made up. Cue words prove reliable on exact spans, and then decide on looser ones."""
    texts = [f"please call +1 (988) 555-{2000 + i}, or pay by card 4111 1111 1111 1111, mail joe{i}@example.com" for i in range(60)]
    texts += [f"order +1 988 555 {i} 12345678 done" for i in range(30)]
    added = {"call (988) 555-2485 now": "phone:5:19", "phone 555-867-5309.": "phone:6:18"}
    left_alone = ["order 555-123-4567 shipped", "serial 555-867-5309", "card 4111 1111 1111 1112", "call 12-34", "section 4 (at) noon"]
    docs = documents(spark, texts + list(added) + left_alone)
    found = by_id(personal_data.find_personal_data(docs))
    assert [found[len(texts) + i]["spans"] for i in range(len(added) + len(left_alone))] == [*added.values(), *[""] * len(left_alone)]
    assert all(found[i]["n_added"] == 0 for i in range(len(texts)))


def test_personal_data_in_long_lists(spark):
    """Made-up lists: the time must not grow with the square of the number of matches."""
    texts = ["12 34, " * 500_000, "a@b.org 4111 1111 1111 1111; " * 30_000]
    found = by_id(personal_data.find_personal_data(documents(spark, texts)))
    assert [(r["n_email"], r["n_card"]) for r in (found[0], found[1])] == [(0, 0), (30_000, 30_000)]
    assert found[1]["base_spans"].endswith(f"email:{29 * 29_999}:{29 * 29_999 + 7},card:{29 * 29_999 + 8}:{29 * 29_999 + 27}")


def test_mix_comes_near_targets(docs):
    rows = source_mixing.mix_sources(docs).collect()
    texts = {r["doc_id"]: (r["text"], r["source"]) for r in docs.collect()}
    assert len(rows) == len(texts)
    size = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    sources, largest = Counter(), Counter()
    for text, source in texts.values():
        sources[source] += size(text)
        largest[source] = max(largest[source], size(text))
    names = sorted(sources, key=lambda s: (s is None, s or ""))
    weights = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, open_, left = {}, set(names), sum(sources.values())
    while open_:
        unit = left / sum(weights[s] for s in open_)
        over = {s for s in open_ if unit * weights[s] > 3 * sources[s]}
        if not over:
            target |= {s: unit * weights[s] for s in open_}
            break
        target |= {s: 3 * sources[s] for s in over}
        left -= sum(3 * sources[s] for s in over)
        open_ -= over
    taken = Counter()
    for r in rows:
        text, source = texts[r["doc_id"]]
        assert (r["size"], r["source_size"]) == (size(text), sources[source])
        assert r["target"] == pytest.approx(target[source])
        assert r["taken"] % max(1, r["size"]) == 0 and r["taken"] <= 3 * r["size"]
        taken[source] += r["taken"]
    assert sum(taken.values()) <= sum(sources.values())
    for s in names:
        assert abs(taken[s] - target[s]) <= 2 * largest[s] + max(largest.values()) * weights[s] / sum(weights.values())
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, source_mixing.mix_sources(docs.repartition(5)).collect()), key=str)


def test_results_of_empty_tables(spark, scratch):
    documents(spark, ["x"]).drop("size", "found_0", "toxicity").limit(0).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([], "vec_id long, embedding array<float>, label int").write.parquet(f"{scratch}/embeddings.parquet")
    for job in (jobs.nearest_embeddings, jobs.mix_sources, jobs.contaminated_documents, jobs.drop_shared_lines, jobs.personal_data_spans,
                jobs.toxicity_scores, jobs.licenses, jobs.languages, jobs.near_copies, jobs.line_token_counts):
        assert job(spark, scratch).count() == 0, job
