"""Words of a text as bytes: runs of ASCII letters, digits and all non-ASCII characters, with A-Z in lower case."""

from __future__ import annotations

from pyspark.sql import DataFrame

_IS_WORD = [48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128 for b in range(256)]
WORD_BYTES = bytes((b + 32 if 65 <= b <= 90 else b) if ok else 32 for b, ok in enumerate(_IS_WORD))


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text in order; NULL has none."""
    return (text or b"").translate(WORD_BYTES).split()


def unused_name(df: DataFrame, stem: str) -> str:
    """`stem`, with underscores added until the frame has no column of that name in any case."""
    taken = {c.lower() for c in df.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem
