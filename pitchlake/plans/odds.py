"""Betting-odds CSV files, stored one text line per row, read by header name.

Files do not share a header: columns are reordered and some are missing.
Each data line is split into fields on the executors and matched to its own
file's header by name, so a reordered file can never shift values between
columns. Rows are then numbered densely across files without a global sort
of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.functions.cleaning import parse_iso_date
from pitchlake.functions.csvtext import csv_fields
from pitchlake.operators.relational import materialize
from pitchlake.operators.windows import sequence_positions
from pitchlake.sources.csv_folder import file_of_row, list_csv_files

# The headers the odds files may carry, and the output column each becomes.
KNOWN_HEADERS = (
    "Game Date", "Home Team", "Away Team", "Home Team Odds", "Away Team Odds",
    "Total at Close", "Open Total", "Home Starter", "Away Starter",
)
# Lines per numbering block when rows are numbered within a file.
BLOCK_LINES = 65536


def header_column(name: str) -> str:
    return name.lower().replace(" ", "_")


def _fields_by_name() -> list[Column]:
    """The value of each known header, taken from `_fields` at its place in `_header`."""
    out = []
    for h in KNOWN_HEADERS:
        pos = F.array_position(F.col("_header"), F.lit(h))
        out.append(F.when(pos > 0, F.try_element_at(F.col("_fields"), pos.cast("int"))).alias(header_column(h)))
    return out


def odds_files_by_name(lines: DataFrame) -> DataFrame:
    """One row per data line of every *.csv file, one column per known header (NULL when absent)."""
    csv = lines.where(F.col("file_name").endswith(".csv"))
    headers = csv.where(F.col("line_no") == 1).select("file_name", csv_fields(F.col("line")).alias("_header"))
    data = csv.where((F.col("line_no") > 1) & (F.trim(F.col("line")) != "")).select(
        "file_name", "line_no", csv_fields(F.col("line")).alias("_fields")
    )
    joined = data.join(headers, "file_name")
    return joined.select("file_name", "line_no", *_fields_by_name())


def typed_odds(rows: DataFrame, *keys: str) -> DataFrame:
    """Odds rows with a date and numbers: `keys`, game_date, both teams, both money lines and the closing total.

    Dates are written YYYY-MM-DD or M/D/YYYY and money lines with or without a
    sign. Empty and unreadable values are NULL; the row stays.
    """
    def number(name: str, pattern: str, kind: str) -> Column:
        return F.when(F.col(name).rlike(pattern), F.col(name).try_cast(kind))

    day = F.col("game_date")
    american = F.when(day.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"), F.try_to_date(day, "M/d/yyyy"))
    return rows.select(
        *keys, F.coalesce(parse_iso_date(day), american).alias("game_date"), "home_team", "away_team",
        number("home_team_odds", r"^[+-]?[0-9]+\z", "int").alias("home_odds"),
        number("away_team_odds", r"^[+-]?[0-9]+\z", "int").alias("away_odds"),
        number("total_at_close", r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z", "double").alias("total_close"),
    )


def game_odds(odds_rows: DataFrame, game: DataFrame, team: DataFrame, team_names: DataFrame) -> DataFrame:
    """Each odds row with every game of that day between its two teams; NULL game_id when there is none.

    `team_names` lists the spellings of a team in odds files and its codes.
    Games are spelled out in all names of both teams first, so one left join
    on day and names finds the matches and keeps unmatched odds.
    """
    codes = team.join(team_names.distinct(), "abbrev")
    home = codes.select(F.col("team_id").alias("home_team_id"), F.col("team_name").alias("home_team"))
    away = codes.select(F.col("team_id").alias("away_team_id"), F.col("team_name").alias("away_team"))
    spelled = game.join(home, "home_team_id").join(away, "away_team_id").select("game_date", "home_team", "away_team", "game_id")
    return typed_odds(odds_rows, "file_name", "line_no").join(spelled, ["game_date", "home_team", "away_team"], "left").select(
        "file_name", "line_no", "game_id", "home_odds", "away_odds", "total_close"
    )


def load_odds_folder(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Load a folder's *.csv odds files, whatever their column order, into one typed table stored at `out_dir`.

    A file's first non-blank line is its header. The lines are stored once with
    their place in the file, as both the headers and the data come from them.
    """
    paths = list_csv_files(spark, folder)
    if paths:
        text = spark.read.text(paths).select(
            F.element_at(F.split(file_of_row(), "/"), -1).alias("file_name"), file_of_row().alias("_file"),
            F.struct(F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("row")).alias("_place"),
            F.col("value").alias("line"),
        )
        lines = materialize(text.where(F.trim("line") != ""))
    else:
        lines = spark.createDataFrame([], "file_name string, _file string, _place struct<start: bigint, row: bigint>, line string")
    headers = lines.groupBy("_file").agg(F.min("_place").alias("_first"), F.min_by("line", "_place").alias("_line"))
    data = lines.join(headers, "_file").where(F.col("_place") > F.col("_first")).select(
        "file_name", csv_fields(F.col("_line")).alias("_header"), csv_fields(F.col("line")).alias("_fields")
    )
    typed_odds(data.select("file_name", *_fields_by_name()), "file_name").write.parquet(out_dir)
    return spark.read.parquet(out_dir)


def consolidate_odds(lines: DataFrame) -> DataFrame:
    """All odds rows with four columns, numbered 0.. by file name then line."""
    rows = odds_files_by_name(lines).select(
        "file_name", "line_no",
        F.col("home_team_odds").alias("home_odds"),
        F.col("away_team_odds").alias("away_odds"),
        F.col("total_at_close").alias("total_close"),
        "game_date",
    ).withColumn("_block", F.struct("file_name", F.floor(F.col("line_no") / BLOCK_LINES).alias("b")))
    numbered = sequence_positions(rows, [], "_block", ["file_name", "line_no"], out="_seq")
    return numbered.select(
        (F.col("_seq") - 1).cast("long").alias("row_id"), "home_odds", "away_odds", "total_close", "game_date"
    )
