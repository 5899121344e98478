"""Schema maintenance as transforms: tables are rebuilt with a declared shape, never altered in place."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform_schema(df: DataFrame, schema: T.StructType, strict: bool = True) -> DataFrame:
    """Select the schema's columns in its order with its types; absent columns become NULL.

    With `strict`, values that do not fit the type raise an error (ANSI cast);
    otherwise they become NULL.
    """
    present = set(df.columns)
    out = []
    for field in schema.fields:
        if field.name in present:
            c = F.col(f"`{field.name}`")
            out.append((c.cast(field.dataType) if strict else c.try_cast(field.dataType)).alias(field.name))
        else:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*out)


def add_column(df: DataFrame, name: str, data_type: T.DataType | str, default=None) -> DataFrame:
    """Add a column holding `default` (or NULL) for every existing row."""
    return df.withColumn(name, F.lit(default).cast(data_type))


def update_where(df: DataFrame, condition: Column, values: Mapping[str, Column | object]) -> DataFrame:
    """Set columns on the rows matching `condition`; other rows and columns are unchanged."""
    return df.withColumns({
        name: F.when(condition, v if isinstance(v, Column) else F.lit(v)).otherwise(F.col(name)).cast(df.schema[name].dataType)
        for name, v in values.items()
    })


def drop_rename_columns(df: DataFrame, drop=(), rename: Mapping[str, str] | None = None) -> DataFrame:
    """Drop columns and rename others in one projection."""
    out = df.drop(*drop)
    return out.withColumnsRenamed(dict(rename or {}))
