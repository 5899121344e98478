"""Scalar cleaning of staging text.

Staging holds every value as text. Missing values arrive either as NULL or as
the literal text 'NaN'; both are treated alike. Integer ids sometimes arrive
as '123456.0', so integers are read through a decimal and rounded half away
from zero instead of being cast directly.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_TEXT = "NaN"
INT_TEXT_PATTERN = r"^-?[0-9]+\z"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True when a staging value is NULL or the text 'NaN'."""
    c = _col(c)
    return c.isNull() | (c == F.lit(MISSING_TEXT))


def missing_to_null(c: str | Column) -> Column:
    """The text with 'NaN' replaced by NULL."""
    return F.nullif(_col(c), F.lit(MISSING_TEXT))


def clean_double(c: str | Column) -> Column:
    """Staging text to double; NULL, 'NaN' and unreadable text give NULL."""
    return missing_to_null(c).try_cast("double")


def clean_int(c: str | Column) -> Column:
    """Staging text to int through a decimal, rounding half away from zero.

    '123.0' gives 123, '2.5' gives 3 and '-2.5' gives -3. NULL, 'NaN' and
    unreadable text give NULL. A single decimal cast is used on purpose: a
    failed direct integer cast of '123.0' costs far more than the decimal.
    """
    return F.round(missing_to_null(c).try_cast("decimal(38,27)")).try_cast("int")


def strict_int_text(c: str | Column) -> Column:
    """True when the text is an optional minus sign followed by digits only."""
    return F.coalesce(_col(c).rlike(INT_TEXT_PATTERN), F.lit(False))


def parse_iso_date(c: str | Column) -> Column:
    """A YYYY-MM-DD text to a date; any other text gives NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def nan_to_null(c: str | Column) -> Column:
    """Floating NaN to NULL; other values unchanged."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def encode_category(c: str | Column, mapping: Mapping[str, int], default: int | None = None) -> Column:
    """Label to integer code by exact match; unmatched values (and NULL) get `default`."""
    c = _col(c)
    expr = None
    for label, code in mapping.items():
        expr = F.when(c == F.lit(label), F.lit(code)) if expr is None else expr.when(c == F.lit(label), F.lit(code))
    return expr.otherwise(F.lit(default).cast("int")).cast("int")


def by_lambda(c: str | Column, value: Callable[[Column], Column]) -> Column:
    """`value` of the column, computed by a lambda function.

    One such column keeps a wide projection fast. Spark fuses a projection with its scan into a single Java method,
    which the JVM never compiles when it is longer than 8,000 bytes. It doesn't fuse lambda functions, and then
    splits the whole projection into short methods.
    """
    return F.transform(F.array(_col(c)), value)[0]


def height_to_inches(c: str | Column) -> Column:
    """A height like 6' 2" (a backslash may precede the apostrophe) to inches; else NULL."""
    c = _col(c)
    pattern = r"^([0-9]+)\\?' ([0-9]+)\"\z"
    feet = F.regexp_extract(c, pattern, 1)
    inches = F.regexp_extract(c, pattern, 2)
    return F.when(c.rlike(pattern), feet.try_cast("int") * 12 + inches.try_cast("int"))


def int_or_null(c: str | Column) -> Column:
    """A code to int when it is all digits, else NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("int"))


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole days from `earlier` to `later` as an int."""
    return F.datediff(_col(later), _col(earlier))


def season_year(d: str | Column) -> Column:
    """Calendar year of a date."""
    return F.year(_col(d))


def fill_default(c: str | Column, value) -> Column:
    """NULL replaced by a default value."""
    return F.coalesce(_col(c), F.lit(value))
