"""Reading a folder of headed CSV files whose headers differ, aligned by column name.

One Spark CSV read aligns columns by position, so files with reordered
headers would silently swap values. Here the first line of each file is read
first; files are then read in groups that share a header, each with its own
column order, so that every file is parsed once.

A row that has more or fewer fields than its header would be cut or filled up.
Such a row is kept whole instead, as its text in the column `MISFIT`.
"""

from __future__ import annotations

import csv
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV dialect: quotes doubled inside quoted values, an empty field is NULL,
# an empty text is written as "".
CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
# The same for one row as a text of its own; `multiLine` keeps line breaks within values as they are.
LINE_OPTIONS = {k: v for k, v in CSV_OPTIONS.items() if k != "header"} | {"multiLine": "true"}
# Reading such a row back. Spark takes texts equal to `nullValue` for NULL, so it is one that no text holds: an empty text then stays apart from NULL.
LINE_READ_OPTIONS = LINE_OPTIONS | {"nullValue": "\uffff", "emptyValue": ""}
# The text of a row whose number of fields isn't its header's; NULL for all other rows.
MISFIT = "_misfit"


def list_files(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """Path and size of every file in a folder and its subfolders.

    Folders are listed one by one: the file system's recursive listing also asks for each file's permissions,
    which takes milliseconds a file on some systems.
    """
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def entries(parent) -> list[tuple]:
        return [(s.getPath(), s.isDirectory(), s.getLen()) for s in fs.listStatus(parent)]

    found, level = [], [root]
    with ThreadPoolExecutor(16) as pool:
        while level:
            listed = [entry for below in pool.map(entries, level) for entry in below]
            found += [(path.toString(), size) for path, is_folder, size in listed if not is_folder]
            level = [path for path, is_folder, _ in listed if is_folder]
    return sorted(found)


def list_csv_files(spark: SparkSession, folder: str, empty: bool = True) -> list[str]:
    """Paths of the *.csv files in a folder and its subfolders, those without content only if `empty`.

    Names that start with a dot or an underscore, and all below them, are not data.
    """
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    start = len(root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(root).toString().rstrip("/")) + 1
    is_data = lambda path: path.endswith(".csv") and not any(part[0] in "._" for part in path[start:].split("/"))
    return [path for path, size in list_files(spark, folder) if (empty or size > 0) and is_data(path)]


def file_of_row() -> Column:
    """The path of the file a scanned row comes from, spelled as in a listing (the scan's own column is URL-encoded)."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def file_headers(spark: SparkSession, paths: list[str]) -> dict[str, tuple[str, ...]]:
    """The fields of each file's first line; () for an empty file. Reads no further than that line."""
    io, hadoop = spark.sparkContext._jvm.java.io, spark.sparkContext._jsc.hadoopConfiguration()

    def header(path: str) -> tuple[str, ...]:
        target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        reader = io.BufferedReader(io.InputStreamReader(target.getFileSystem(hadoop).open(target), "UTF-8"))
        try:
            return tuple(next(csv.reader([reader.readLine() or ""]), ()))
        finally:
            reader.close()

    with ThreadPoolExecutor(16) as pool:
        return dict(zip(paths, pool.map(header, paths)))


def read_files_with_header(spark: SparkSession, paths: list[str], header: tuple[str, ...]) -> DataFrame:
    """Rows of files that all carry `header`, read as text, with their `file` and `MISFIT`."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in (*header, MISFIT)])
    reader = spark.read.options(**CSV_OPTIONS).options(multiLine="true", columnPruning="false", columnNameOfCorruptRecord=MISFIT)
    return reader.schema(schema).csv(paths).withColumn("file", file_of_row())


def read_csv_by_header(spark: SparkSession, folder: str) -> DataFrame:
    """All fitting rows of all *.csv files of a folder as text, stacked by header name, with a `file` column.

    Non-CSV files are ignored; header-only and empty files add nothing.
    """
    groups: dict[tuple[str, ...], list[str]] = {}
    for path, header in file_headers(spark, list_csv_files(spark, folder)).items():
        groups.setdefault(header, []).append(path)
    out = None
    for header, paths in groups.items():
        if header:
            part = read_files_with_header(spark, paths, header).where(F.col(MISFIT).isNull()).drop(MISFIT)
            out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out if out is not None else spark.createDataFrame([], "file string")
