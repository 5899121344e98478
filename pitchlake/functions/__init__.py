"""Column expressions: cleaning, encoding, geography and CSV text.

Every function returns a native Column, so it runs inside whole-stage
code generation; none is a Python UDF.
"""

from pitchlake.functions.cleaning import (
    clean_double,
    clean_int,
    days_between,
    encode_category,
    fill_default,
    height_to_inches,
    int_or_null,
    is_missing,
    missing_to_null,
    nan_to_null,
    parse_iso_date,
    season_year,
    strict_int_text,
)
from pitchlake.functions.geo import haversine_km
from pitchlake.functions.csvtext import csv_fields

__all__ = [
    "clean_double", "clean_int", "days_between", "encode_category", "fill_default",
    "height_to_inches", "int_or_null", "is_missing", "missing_to_null", "nan_to_null",
    "parse_iso_date", "season_year", "strict_int_text", "haversine_km", "csv_fields",
]
