"""Splitting one CSV text line into fields, JVM-side.

A field is either double-quoted (a doubled quote inside stands for one quote,
commas inside are kept) or runs to the next comma. The result is an array of
fields with quotes removed; an empty field is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every field follows a comma once the line is prefixed with one; a field is
# quoted (quotes doubled inside) or runs to the next comma. The possessive
# repeats keep the matcher from recursing, whatever the length of a field.
CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*)'


def csv_fields(line: Column) -> Column:
    """array<string> of the line's fields; quoted fields unquoted, empty fields NULL."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD_PATTERN), 1)

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.regexp_replace(F.substring(f, 2, 1 << 30), r'"$', "")
        value = F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)
        return F.when(F.length(value) > 0, value)

    return F.transform(raw, unquote)
