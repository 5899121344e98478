"""Reading CSV folders by header name, and schema transforms."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchlake.operators.schema import add_column, conform_schema, drop_rename_columns, update_where
from pitchlake.sources.csv_folder import read_csv_by_header


def test_files_with_reordered_headers_align_by_name(spark, scratch):
    a = spark.createDataFrame([("1", "2")], "x string, y string")
    b = spark.createDataFrame([("4", "3")], "y string, x string")
    c = spark.createDataFrame([("5",)], "x string")
    a.coalesce(1).write.option("header", True).csv(f"{scratch}/a")
    b.coalesce(1).write.option("header", True).csv(f"{scratch}/b")
    c.coalesce(1).write.option("header", True).csv(f"{scratch}/c")
    spark.createDataFrame([("ignored,text",)], "value string").coalesce(1).write.text(f"{scratch}/notes")
    got = sorted(tuple(r) for r in read_csv_by_header(spark, scratch).select("x", "y").collect())
    assert got == [("1", "2"), ("3", "4"), ("5", None)]


def test_conform_add_update_drop(spark):
    df = spark.createDataFrame([("1", "NaN", "a"), ("2", "3.5", "b")], "id string, m string, extra string")
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("m", T.DoubleType()), T.StructField("z", T.StringType())])
    conformed = conform_schema(df, schema)
    assert conformed.schema == schema
    flagged = add_column(conformed, "is_valid", "boolean", False)
    repaired = update_where(flagged, F.isnan("m"), {"m": F.lit(None)})
    assert sorted((r.id, r.m, r.is_valid) for r in repaired.collect()) == [(1, None, False), (2, 3.5, False)]
    assert drop_rename_columns(repaired, ["z"], {"id": "game_id"}).columns == ["game_id", "m", "is_valid"]
