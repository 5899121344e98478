"""Recognise licence texts by the digest of their canonical form.

A text's canonical form is its words in lower case without punctuation, title,
copyright lines and holders' names, with equivalent spellings made one. Whole documents and single
lines are digested and hash-joined to the digests of known licence texts and notices.

NULL and empty texts match nothing. Repeated rows give repeated results.
"""

from __future__ import annotations

import re

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.llm.license_texts import LICENSES
from pitchlake.llm.words import words_of

#: Spellings that licence matching guidelines treat as equal.
SPELLINGS = {
    b"licence": b"license", b"licenced": b"licensed", b"licences": b"licenses", b"licencing": b"licensing",
    b"sublicence": b"sublicense", b"organisation": b"organization", b"authorised": b"authorized", b"acknowledgement": b"acknowledgment",
    b"favour": b"favor", b"merchantibility": b"merchantability", b"whilst": b"while", b"copyrightholder": b"copyright holder",
    b"https": b"http",
}
#: The same for spellings of several words, between spaces.
PHRASES = {b" per cent ": b" percent ", b" non commercial ": b" noncommercial ", b" sub license ": b" sublicense "}
#: Parts that name the holder of the rights, which differ between copies of one licence.
HOLDERS = [
    (re.compile(rb" neither the names? of .{1,200}? nor the names of (?:its |the |any )?contributors "), b" neither the name nor the names of contributors "),
    (re.compile(rb" provided by .{1,200}? as is "), b" provided as is "),
    (re.compile(rb" in no event shall .{1,200}? be liable "), b" in no event shall be liable "),
]
#: The publisher's address in the head of GNU licences, which has changed over the years.
ADDRESS = re.compile(rb" (?:(?:59 temple place|51 franklin st|675 mass ave)[a-z0-9 ]{1,60}? usa|http fsf org)(?= )")
#: A licence's name before its text.
TITLE = re.compile(
    rb"^ (?:the )?(?:(?:mit|expat|isc|apache|artistic|mozilla public|gnu (?:lesser |library )?general public|gnu free documentation"
    rb"|(?:new |modified |revised |simplified )?bsd(?: [23] clause)?(?: new or revised| simplified)?|[23] clause bsd) license(?: mit| expat| isc)?"
    rb"|creative commons legal code(?: cc0 1 0 universal)?|cc0 1 0 universal)"
    rb"(?: version [0-9](?: [0-9])?\b(?:(?: [0-9]{1,2})? [a-z]+ [0-9]{4}\b)?)?(?: http www apache org licenses)?(?= )")
#: Lines that name a holder. In wrapped text, lines can also start with "copyright" or "(c)" in the middle of a sentence.
COPYRIGHT_LINE = re.compile(
    rb"^[ \t*/#;-]*(?:copyright[ \t:]*(?:\(c\)|\xc2\xa9|[0-9<\[{]|(?<=[ \t:])(?!(?:(?:notice|holder|owner|law|licen[cs]e|interest)s?|ownership|disclaimer"
    rb"|permission|statement|treaty|doctrines|resulting|and|or|on|of|if|is|are|the(?:[ \t]+(?:software|library|program)|[ \t\r]*$))(?![a-z]))[a-z\x80-\xff])"
    rb"|\(c\)[ \t]+(?!(?:you|under|representations|the(?:[ \t]+licenses|[ \t\r]*$))(?![a-z]))\S|\xc2\xa9)[^\n]*$|^[ \t*/#;-]*all rights reserved\.?[ \t\r]*$", re.I | re.M)


def canonical_words(text: bytes | None) -> list[bytes]:
    text = text or b""
    folded = text.lower()
    if b"copyright" in folded or b"(c)" in folded or b"\xc2\xa9" in text or b"all rights" in folded:
        text = COPYRIGHT_LINE.sub(b"", text)
    joined = b" %b " % b" ".join([SPELLINGS.get(w, w) for w in words_of(text)])
    for phrase, usual in PHRASES.items():
        joined = joined.replace(phrase, usual)
    for pattern, usual in HOLDERS:
        joined = pattern.sub(usual, joined)
    if b" copies of this license document " in joined:
        joined = ADDRESS.sub(b"", joined)
    return TITLE.sub(b"", joined).split()


def digest(words: list[bytes]) -> bytes:
    return xxhash.xxh3_128_digest(b" ".join(words))


def known_digests(spark: SparkSession, licenses: dict[str, list[str]] = LICENSES) -> DataFrame:
    """(digest, license) of every known text; a bounded table, one row per text."""
    rows = [(digest(canonical_words(t.encode())), name) for name, texts in licenses.items() for t in texts]
    return spark.createDataFrame(rows, "digest binary, license string").dropDuplicates(["digest"])


def find_licenses(docs: DataFrame, licenses: dict[str, list[str]] = LICENSES, text_col: str = "text") -> DataFrame:
    """Licence texts and notices in documents: doc_id, line (NULL for the whole text, else from 0) and license.

    Texts and lines whose word count equals no known text's can't match and get no digest.
    """
    sizes = {len(canonical_words(t.encode())) for texts in licenses.values() for t in texts} - {0}
    unit = pa.struct([("line", pa.int32()), ("digest", pa.binary())])

    @F.arrow_udf("array<struct<line: int, digest: binary>>")
    def digests(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            text = text.as_py() or b""
            lines = [canonical_words(line) for line in text.split(b"\n")]
            found = [{"line": i, "digest": digest(words)} for i, words in enumerate(lines) if words and len(words) in sizes]
            if len(lines) > 1 and len(words := canonical_words(text)) in sizes:
                found.append({"line": None, "digest": digest(words)})
            elif len(lines) == 1 and found:
                found.append({"line": None, "digest": found[0]["digest"]})
            out.append(found)
        return pa.array(out, pa.list_(unit))

    units = docs.select("doc_id", F.explode(digests(F.col(text_col).cast("binary"))).alias("u"))
    known = F.broadcast(known_digests(docs.sparkSession, licenses))
    return units.select("doc_id", "u.line", "u.digest").join(known, "digest").select("doc_id", "line", "license")
