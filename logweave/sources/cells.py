"""Wide-column cell tables: ``row_key, family, qualifier, value, version``.

A wide-column store is modelled as a table of versioned cells.  Writing
appends new versions; reading takes the newest version of each cell, as a
default scan of such a store does.

A store is a folder to which runs append files; ``compact_cells`` merges them.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.sources import merged

CELL_COLUMNS = ["row_key", "family", "qualifier", "value", "version"]
CELL_KEY = ["row_key", "family", "qualifier", "version"]
CELL_SCHEMA = "row_key string, family string, qualifier string, value string, version bigint"


def latest_cells(cells: DataFrame) -> DataFrame:
    """The newest version of every ``(row_key, family, qualifier)``.

    The value comes with its version even when it is null and older
    versions hold text.  Aggregating the ``(version, value)`` pair keeps
    the reduction partial on the map side, so a hot row key does not
    gather its versions in one task.
    """
    newest = F.max(F.struct(F.col("version"), F.col("value"))).alias("_newest")
    return (cells.groupBy("row_key", "family", "qualifier").agg(newest)
            .select("row_key", "family", "qualifier",
                    F.col("_newest.value").alias("value"), F.col("_newest.version").alias("version")))


def to_cells(df: DataFrame, key: str, family: str, columns: dict[str, str],
             version: int | None = None) -> DataFrame:
    """One cell per row and column: ``columns`` maps qualifier to source column.

    Values are stored as text (numbers as plain decimal digits).  All cells
    of one call share ``version``, the write time in epoch milliseconds
    unless given.
    """
    stamp = int(time.time() * 1000) if version is None else version
    pairs = [F.struct(F.lit(q).alias("qualifier"), F.col(c).cast("string").alias("value"))
             for q, c in columns.items()]
    return (df.select(F.col(key).cast("string").alias("row_key"), F.explode(F.array(*pairs)).alias("_c"))
            .select("row_key", F.lit(family).alias("family"), "_c.qualifier", "_c.value",
                    F.lit(stamp).cast("bigint").alias("version")))


def append_cells(cells: DataFrame, path: str) -> None:
    """Append cells to a Parquet cell store."""
    cells.select(*CELL_COLUMNS).write.mode("append").parquet(path)


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    """All cells of a store, merged or appended since."""
    return merged.read(spark, path, CELL_SCHEMA)


def _sorted_once(cells: DataFrame) -> DataFrame:
    # Equal cells meet in one range, so dropping repeats needs no shuffle of its own, and a hot row is divided.
    once = cells.repartitionByRange(*CELL_KEY).dropDuplicates(CELL_KEY)
    return once.sortWithinPartitions(*CELL_KEY).select(*CELL_COLUMNS)


def compact_cells(spark: SparkSession, path: str) -> None:
    """Merge a store's files into few large ones, sorted by cell, keeping cells written several times once.

    All versions stay, null values too.  See ``merged.merge`` for readers and writers meanwhile.
    """
    merged.merge(spark, path, CELL_SCHEMA, _sorted_once)
