"""Arranging a table so that filters on either of two columns skip most of it.

A table sorted by one column can only be searched quickly by that one.  Here
both are cut into ranges with about equally many rows, and the grid of ranges is
walked along a curve that keeps neighbours together, so each file covers a
small range of both columns and Parquet's statistics rule out the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANGE_BITS = 5
#: Bytes of a text that fit into a number that sorts alike.
PREFIX_BYTES = 7


def text_order(c: Column) -> Column:
    """A number that sorts as the first bytes of a text do."""
    digits = F.rpad(F.substring(F.hex(F.encode(c, "UTF-8")), 1, 2 * PREFIX_BYTES), 2 * PREFIX_BYTES, "0")
    return F.conv(digits, 16, 10).cast("bigint")


def _range_number(key: Column, bounds: list[int]) -> Column:
    """How many of the bounds lie below ``key``; 0 for null."""
    return F.size(F.filter(F.lit(bounds).cast("array<bigint>"), lambda bound: bound < key))


def along_curve(df: DataFrame, text: str, time: str, files: int | None = None) -> DataFrame:
    """``df`` arranged by ranges of a text and a timestamp column, to be written as it is.

    A popular text is divided by time.  Spark chooses the number of files by their
    size unless it is given.
    """
    keys = [text_order(F.col(text)), F.unix_micros(time)]
    shares = F.array(*[F.lit(i / 2 ** RANGE_BITS) for i in range(1, 2 ** RANGE_BITS)])
    # One row with the bounds of the ranges.
    bounds = df.agg(*[F.percentile_approx(k, shares, 1000).alias(f"_{i}") for i, k in enumerate(keys)]).first()
    place = F.lit(0)
    for i, key in enumerate(keys):
        number = _range_number(key, bounds[i] or [])
        for bit in range(RANGE_BITS):
            one = F.shiftright(number, bit).bitwiseAND(1)
            place = place + F.shiftleft(one, 2 * bit + 1 - i)
    order = [F.col("_place"), F.col(text), F.col(time)]
    placed = df.withColumn("_place", place)
    parted = placed.repartitionByRange(files, *order) if files else placed.repartitionByRange(*order)
    return parted.sortWithinPartitions(*order).drop("_place")
