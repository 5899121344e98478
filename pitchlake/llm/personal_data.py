"""Find personal data with labelers whose reliability is learnt without labels.

Exact patterns give the base spans: e-mail addresses, IP addresses, payment
card numbers and phone numbers in international form. Looser patterns and
matches that fail a check are further candidates. Four labelers vote on each
candidate or abstain: the exact pattern, a checksum or limits, a gazetteer, and
cue words before it. Expectation-maximisation estimates how often each labeler
is right per kind, and so how likely each candidate is personal data. A naive
Bayes classifier over the candidate's votes and shape then is trained on
these likelihoods and adds the candidates that it accepts to the base spans.

Everything is a DataFrame expression; texts are read once and never shuffled, and
the work grows in proportion to a text's length and matches. NULL and empty texts
have no spans, repeated rows have the same ones, and an empty table gives no rows.
Positions are code points, the end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.operators.relational import materialize

KINDS = ["email", "ip", "card", "phone"]
#: The base patterns. Possessive repeats and the look-behinds find the same matches
#: as plain repeats, without going back over long runs.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Other ways to write the same kinds.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?(?:\(at\)|\[at\])\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|\(dot\)|\[dot\])\x20?[A-Za-z0-9-]++)++",
    "phone": r"(?<![0-9+-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9-])",
}
GUARDS = {"email": "@", "phone": "+"}
TOP_DOMAINS = ["com", "org", "net", "edu", "gov", "io", "info", "de", "fr", "es", "uk", "eu", "ch", "at", "it", "nl"]
CUES = {
    "email": r"mail|contact|write|address|correo|courriel|schreib",
    "ip": r"\bip\b|host|server|address|client|adresse",
    "card": r"card|visa|credit|payment|karte|carte|tarjeta",
    "phone": r"phone|call|tel|mobile|fax|contact|anruf|appel|llam",
}
COUNTER_CUES = r"version|order|isbn|section|figure|page|serial|invoice|build|part no"
VOTES = ["pattern", "limits", "gazetteer", "context"]
#: Feature slots of each kind, and one more for how common the kind's real candidates are.
FEATURE_SLOTS = 512
#: Running values are worked out in blocks of this many items.
BLOCK = 256


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, combine: Callable[[Column, Column], Column], first: int) -> Column:
    """For each item of an integer array, all items before it combined.

    An array can only grow by being copied. So items are combined in blocks, and only a block's results are copied.
    """
    def scan(start: Column, places: Column, value: Callable[[Column], Column]) -> Column:
        state = F.struct(start.alias("so_far"), F.array().cast("array<int>").alias("out"))
        add = lambda s, i: F.struct(combine(s["so_far"], value(i)).alias("so_far"), F.concat(s["out"], F.array(s["so_far"])).alias("out"))
        return F.aggregate(places, state, add, lambda s: s["out"])

    def in_blocks(v: Column) -> Column:
        places = lambda b: F.sequence(b * BLOCK, F.least(b * BLOCK + BLOCK, F.size(v)) - 1)
        blocks = F.sequence(F.lit(0), F.floor((F.size(v) - 1) / BLOCK).cast("int"))
        totals = F.transform(blocks, lambda b: F.aggregate(places(b), F.lit(first), lambda s, i: combine(s, F.get(v, i))))
        starts = scan(F.lit(first), totals, lambda total: total)
        return _let(starts, lambda at: F.flatten(F.transform(blocks, lambda b: scan(F.get(at, b), places(b), lambda i: F.get(v, i)))))

    return _let(values, lambda v: F.when(F.size(v) > 0, in_blocks(v)).otherwise(F.array().cast("array<int>")))


def locate(text: Column, pattern: str, shortest: int = 1) -> Column:
    """All matches of `shortest` characters or more, in order, as structs of start, stop, the match and the 24 characters before it."""
    gaps, matches = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.zip_with(gaps, matches, lambda gap, found: F.struct(
        F.char_length(gap).alias("gap"), F.coalesce(F.char_length(found), F.lit(0)).alias("size"),
        F.lower(F.substring(gap, -24, 24)).alias("before"), found.alias("text")))

    def spans(pieces: Column) -> Column:
        before = running(F.transform(pieces, lambda p: p["gap"] + p["size"]), lambda a, b: a + b, 0)
        placed = F.zip_with(pieces, before, lambda p, at: F.struct(
            (at + p["gap"]).alias("start"), (at + p["gap"] + p["size"]).alias("stop"), p["text"].alias("text"), p["before"].alias("before")))
        return F.filter(placed, lambda s: s["stop"] - s["start"] >= shortest)

    return _let(pieces, spans)


def luhn(digits: Column) -> Column:
    """Whether a digit string passes the Luhn checksum."""
    def value(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        twice = digit * 2
        return F.when(i % 2 == 1, digit).otherwise(twice - F.when(twice > 9, 9).otherwise(0))

    total = F.aggregate(F.sequence(F.lit(1), F.char_length(digits)), F.lit(0), lambda s, i: s + value(i))
    return total % 10 == 0


def _digits(text: Column) -> Column:
    return F.translate(text, " ().+-", "")


def _limits(kind: str, text: Column) -> Column:
    """The check that a match of the base pattern must pass; NULL if the pattern says it all."""
    digits = _digits(text)
    if kind == "ip":
        return text.rlike(r"^0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])){3}$")
    if kind == "card":
        return F.when(F.char_length(digits).between(12, 19), luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.char_length(digits).between(9, 15)
    return F.lit(None).cast("boolean")


def _gazetteer(kind: str, text: Column) -> Column:
    """1, 0 or -1 (no opinion) from lists of known domains, ranges and prefixes."""
    if kind == "email":
        return F.when(F.lower(F.regexp_extract(text, r"([A-Za-z0-9-]+)$", 1)).isin(TOP_DOMAINS), 1).otherwise(-1)
    if kind == "ip":
        return F.when(text.rlike(r"^(0|127|255)\."), 0).otherwise(1)
    if kind == "card":
        return F.when(_digits(text).rlike("^(4|5[1-5]|3[47]|35|6011|65)"), 1).otherwise(0)
    return F.when(text.rlike(r"^\+(1|33|34|39|4[0-9]|5[0-9]|61|7|8[1-6]|9[0-9])"), 1).otherwise(-1)


def _candidates(kind: str, spans: Column, exact: bool) -> Column:
    def describe(span: Column) -> Column:
        passes = _limits(kind, span["text"])
        cue = F.when(span["before"].rlike(CUES[kind]), 1).when(span["before"].rlike(COUNTER_CUES), 0).otherwise(-1)
        votes = F.array(F.lit(int(exact)), F.coalesce(passes.cast("int"), F.lit(-1)), _gazetteer(kind, span["text"]), cue)
        shape = F.xxhash64(F.regexp_replace(F.regexp_replace(span["text"], "[A-Za-z]+", "a"), "[0-9]", "9"))
        base = F.coalesce(passes, F.lit(True)) if exact else F.lit(False)
        return F.struct(span["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), span["stop"].alias("stop"),
                        base.alias("base"), votes.alias("votes"), shape.alias("shape"))

    described = F.transform(spans, describe)
    return described if exact else F.filter(described, lambda c: c["votes"][1] != 0)


def _without_overlaps(candidates: Column) -> Column:
    """Base spans and the candidates that overlap none of them, in the order of their starts."""

    def free(c: Column) -> Column:
        stops = running(F.transform(c, lambda x: F.when(x["base"], x["stop"]).otherwise(0)), F.greatest, 0)
        last = (1 << 31) - 1
        starts = F.reverse(running(F.reverse(F.transform(c, lambda x: F.when(x["base"], x["start"]).otherwise(last))), F.least, last))
        limits = F.arrays_zip(c.alias("c"), stops.alias("stop"), starts.alias("start"))
        clear = F.filter(limits, lambda x: x["c"]["base"] | ((x["stop"] <= x["c"]["start"]) & (x["start"] >= x["c"]["stop"])))
        return F.transform(clear, lambda x: x["c"])

    return _let(F.array_sort(candidates), free)


def find_candidates(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(doc_id, candidates): every span that might be personal data, with the labelers' votes.

    Base spans are marked; other candidates that overlap one are left out.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    none = F.array().cast("array<struct<start: int, kind: int, stop: int, base: boolean, votes: array<int>, shape: bigint>>")
    digits, parts = F.col("_digits"), []
    for kind, pattern in PATTERNS.items():
        possible = F.contains(F.col("_text"), F.lit(GUARDS[kind])) if kind in GUARDS else digits
        # most numbers match the card pattern, but none of fewer than 12 characters can be a card
        found = locate(F.col("_text"), pattern, shortest=12 if kind == "card" else 1)
        parts.append(F.when(possible, _candidates(kind, found, True)).otherwise(none))
    marks = F.lower("_text").rlike(r"[(\[]at[)\]]")
    parts.append(F.when(marks, _candidates("email", locate(F.col("_text"), LOOSE["email"]), False)).otherwise(none))
    parts.append(F.when(digits, _candidates("phone", locate(F.col("_text"), LOOSE["phone"]), False)).otherwise(none))
    read = docs.select("doc_id", text.alias("_text")).select("*", F.col("_text").rlike("[0-9]").alias("_digits"))
    return read.select("doc_id", _without_overlaps(F.concat(*parts)).alias("candidates"))


def _sum(items: Column, value) -> Column:
    return F.aggregate(items, F.lit(0.0), lambda total, x: total + value(x))


def _likelihood(votes: Column, rates: Column, prior: Column) -> Column:
    """Probability that a candidate with these votes is real. `rates` holds, per labeler, the chance of a yes if real and if not."""
    both = F.zip_with(votes, rates, lambda v, r: F.struct(v.alias("v"), r["real"].alias("real"), r["other"].alias("other")))

    def product(side: str) -> Column:
        return F.aggregate(both, F.lit(1.0), lambda p, x: p * F.when(x["v"] == 1, x[side]).when(x["v"] == 0, 1 - x[side]).otherwise(1.0))

    yes, no = prior * product("real"), (1 - prior) * product("other")
    return yes / (yes + no)


def labeler_reliability(candidates: DataFrame, steps: int = 12) -> DataFrame:
    """Per kind: prior (share of real candidates) and rates, estimated by expectation-maximisation.

    Works on the counts of equal votes, at most 81 per kind.
    """
    patterns = candidates.groupBy("kind", "votes").agg(F.count("*").cast("double").alias("n"))
    by_kind = patterns.groupBy("kind").agg(F.array_sort(F.collect_list(F.struct("votes", "n"))).alias("seen"))
    rate = F.struct(F.lit(0.8).alias("real"), F.lit(0.2).alias("other"))
    start = F.struct(F.lit(0.5).alias("prior"), F.array(*[rate] * len(VOTES)).alias("rates"))

    def step(state: Column, _: Column) -> Column:
        weighed = F.transform("seen", lambda s: F.struct(
            s["votes"].alias("votes"), s["n"].alias("n"), (s["n"] * _likelihood(s["votes"], state["rates"], state["prior"])).alias("real")))
        # one array per step: the sums below read it several times
        return F.transform(F.array(weighed), lambda w: F.struct(
            ((_sum(w, lambda x: x["real"]) + 1) / (_sum(w, lambda x: x["n"]) + 2)).alias("prior"),
            F.transform(F.sequence(F.lit(0), F.lit(len(VOTES) - 1)), lambda i: F.struct(
                ((_sum(w, lambda x: F.when(F.get(x["votes"], i) == 1, x["real"]).otherwise(0.0)) + 4)
                 / (_sum(w, lambda x: F.when(F.get(x["votes"], i) >= 0, x["real"]).otherwise(0.0)) + 5)).alias("real"),
                ((_sum(w, lambda x: F.when(F.get(x["votes"], i) == 1, x["n"] - x["real"]).otherwise(0.0)) + 1)
                 / (_sum(w, lambda x: F.when(F.get(x["votes"], i) >= 0, x["n"] - x["real"]).otherwise(0.0)) + 5)).alias("other"),
            )).alias("rates")))[0]

    fitted = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step)
    return by_kind.select("kind", fitted.alias("fit")).select("kind", "fit.prior", "fit.rates")


def _features(c: Column | None = None) -> Column:
    """A candidate's slots: its kind's own, then one for each labeler's vote and one for the shape."""
    get = (lambda name: F.col(name)) if c is None else (lambda name: c[name])
    first = get("kind") * (FEATURE_SLOTS + 1)
    slot = lambda *seen: first + 1 + F.pmod(F.xxhash64(*seen), F.lit(FEATURE_SLOTS)).cast("int")
    return F.array(first, *[slot(F.lit(i), get("votes")[i]) for i in range(len(VOTES))], slot(F.lit(len(VOTES)), get("shape")))


def train_span_classifier(candidates: DataFrame) -> DataFrame:
    """(slot, weight) of a naive Bayes classifier, learnt from the labelers' combined votes.

    A kind's own slot has the logarithm of the odds that a candidate is real. Each other slot has that of how
    much more often real candidates have it than others, so the odds count once and every feature once.
    """
    reliability = F.broadcast(labeler_reliability(candidates))
    likely = candidates.join(reliability, "kind").select(
        "kind", _likelihood(F.col("votes"), F.col("rates"), F.col("prior")).alias("real"), _features().alias("slots"))
    sums = likely.select("kind", "real", F.explode("slots").alias("slot")).groupBy("kind", "slot").agg(
        (F.sum("real") + 0.5).alias("yes"), (F.sum(1 - F.col("real")) + 0.5).alias("no"))
    own = F.col("slot") == F.col("kind") * (FEATURE_SLOTS + 1)
    of_kind = sums.where(own).select("kind", F.log(F.col("yes") / F.col("no")).alias("odds"))
    # one row per kind
    both = sums.join(F.broadcast(of_kind), "kind")
    return both.select("slot", F.when(own, F.col("odds")).otherwise(F.log(F.col("yes") / F.col("no")) - F.col("odds")).alias("weight"))


def _join_spans(spans: Column) -> Column:
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["stop"].alias("stop"))))
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["stop"].cast("string"))), ",")


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Per document: doc_id, the number of base spans of each kind, base_spans, spans (with those added) and n_added.

    Spans are written kind:start:end, by start, then kind. An added span never overlaps a base span.
    """
    found = materialize(find_candidates(docs, text_col))
    flat = found.select(F.explode("candidates").alias("c")).select("c.*")
    weights = train_span_classifier(flat).agg(F.map_from_entries(F.collect_list(F.struct("slot", "weight"))).alias("w")).scalar()
    score = lambda c: F.aggregate(_features(c), F.lit(0.0), lambda total, slot: total + F.coalesce(F.element_at(F.col("_weights"), slot), F.lit(0.0)))
    base = F.filter("candidates", lambda c: c["base"])
    split = found.select("doc_id", "candidates", base.alias("_base"), F.when(F.size("candidates") > F.size(base), weights).alias("_weights"))
    # a failed checksum or limit rules a candidate out
    added = F.filter("candidates", lambda c: ~c["base"] & (c["votes"][1] != 0) & (score(c) > 0))
    both = split.select("doc_id", "_base", F.when(F.col("_weights").isNotNull(), added).otherwise(F.slice("candidates", 1, 0)).alias("_added"))
    of_kind = lambda kind: F.filter("_base", lambda c: c["kind"] == kind)
    counts = [F.size(of_kind(k)).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return both.select("doc_id", *counts, _join_spans(F.col("_base")).alias("base_spans"),
                       _join_spans(F.concat("_base", "_added")).alias("spans"), F.size("_added").cast("long").alias("n_added"))
