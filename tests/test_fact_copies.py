"""On tables with conflicting copies of a pitch key, the fact keeps exactly one whole copy."""

from pyspark.sql import functions as F

from pitchlake.plans import staging, warehouse
from pitchlake.functions.cleaning import clean_int
from pitchlake.schemas import FACT_KEY, RAW_COLUMNS, RAW_SCHEMA
from pitchlake.sources.tables import read_table


def test_fact_row_is_one_of_its_copies(spark, data_root):
    raw = read_table(spark, f"{data_root}/odd", "raw_pitches")
    ws = warehouse.Warehouse(raw)
    fact = ws.fact.select(*FACT_KEY, "pitcher_id", "batter_id", "release_speed", "pitch_type_id")
    copies = warehouse.build_pitch_fact(raw, ws.dimensions)  # the same rules, before choosing
    typed = warehouse.typed_pitch_rows(raw).select(
        *FACT_KEY, "pitcher_id", "batter_id", "release_speed", F.col("_text_pitch_type_id").alias("_pt")
    )
    dims = ws.dictionary("pitch_type").select(F.col("value").alias("_pt"), F.col("id").alias("pitch_type_id"))
    candidates = typed.join(dims, "_pt", "left").drop("_pt")
    assert fact.count() == fact.select(*FACT_KEY).distinct().count()
    assert fact.count() == copies.count()
    raw_key = ("game_pk", "at_bat_number", "pitch_number")
    keys = staging.passing_rows(raw).select(*[clean_int(c).alias(n) for c, n in zip(raw_key, FACT_KEY)]).distinct()
    assert fact.count() == keys.count()
    cond = [fact[c].eqNullSafe(candidates[c]) for c in fact.columns]
    unmatched = fact.join(candidates, cond, "left_anti")
    assert unmatched.count() == 0


def test_parsing_code_is_short_enough_to_be_compiled(spark):
    raw = spark.createDataFrame([("1",) * len(RAW_COLUMNS)], RAW_SCHEMA)
    stages = warehouse.typed_pitch_rows(raw)._jdf.queryExecution().debug().codegenToSeq()
    sizes = [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]
    # The JVM leaves longer methods to its interpreter.
    assert 0 < max(sizes) <= 8000
