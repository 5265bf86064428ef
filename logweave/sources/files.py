"""File and catalog sources and sinks.

Readers return DataFrames without running actions; writers run exactly one
Spark job each.
"""

from __future__ import annotations

import time
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logweave.session import table_path


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A named Parquet table of a tables folder (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """One row per line of the text files at ``path``: ``value string``."""
    return spark.read.text(path)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """One ``(path, content)`` row per file, the whole file as one string.

    Unlike the RDD ``wholeTextFiles`` call, empty files give no row.
    """
    return (spark.read.text(path, wholetext=True)
            .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content")))


def lines_to_files(lines: DataFrame, path_col: str = "path", order_col: str = "line_no",
                   value_col: str = "value") -> DataFrame:
    """Reassemble files held as numbered lines: ``path, content, lines, chars``.

    Lines are joined in ascending order with single LFs, blank lines kept,
    no LF at the end.  A file's lines meet in one task, which is the unit
    the result row needs anyway; partial aggregation is not possible for
    an ordered concatenation.
    """
    ordered = F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("n"),
                                                   F.col(value_col).alias("v"))))
    return (lines.groupBy(path_col)
            .agg(ordered.alias("_lines"))
            .select(F.col(path_col).alias("path"),
                    F.array_join(F.transform("_lines", lambda x: x["v"]), "\n").alias("content"),
                    F.size("_lines").cast("bigint").alias("lines"))
            .withColumn("chars", F.char_length("content").cast("bigint"))
            .select("path", "content", "lines", "chars"))


def read_parquet(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Parquet files; filters and column selections reach the scan."""
    return spark.read.parquet(*([path] if isinstance(path, str) else path))


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON lines; the schema is inferred unless given, missing keys are null."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_csv(spark: SparkSession, path: str, sep: str = ",", header: bool = False,
             schema: StructType | str | None = None) -> DataFrame:
    """Delimited text: names from a header with inferred types, or a declared schema."""
    reader = spark.read.option("sep", sep).option("header", header)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table by name (Hive metastore when the session enables it)."""
    return spark.table(name)


def from_rows(spark: SparkSession, rows: Iterable, schema: StructType | str) -> DataFrame:
    """Distribute a small local collection as a DataFrame."""
    return spark.createDataFrame(list(rows), schema)


def format_pairs(df: DataFrame, key: str, value: str) -> DataFrame:
    """``(key,value)`` text lines, the tuple form of a pair."""
    return df.select(F.format_string("(%s,%s)", F.col(key), F.col(value).cast("string")).alias("value"))


def timestamped(path: str, millis: int | None = None) -> str:
    """``path`` with ``-<epoch millis>`` appended, a new folder per run."""
    return f"{path}-{millis if millis is not None else int(time.time() * 1000)}"


def write_lines(df: DataFrame, path: str, column: str | Column = "value") -> str:
    """Write one text line per row into a new folder; returns the folder."""
    df.select(F.col(column) if isinstance(column, str) else column).write.mode("errorifexists").text(path)
    return path


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write CSV with a header, replacing what is there.

    ``single_file`` gathers the rows into one file, meant for small reports
    such as a top-k result.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True) \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    return path


def resize(df: DataFrame, n: int, by: Sequence[str] = ()) -> DataFrame:
    """Change the number of partitions: a shuffle to grow or re-key, a merge to shrink."""
    if by:
        return df.repartition(n, *by)
    if n < df.rdd.getNumPartitions():
        return df.coalesce(n)
    return df.repartition(n)
