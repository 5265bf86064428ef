"""Consecutive numbers for the rows of a table in a global order.

A window over the whole table would number it in a single task.  Here rows
are dealt to partitions by ranges of the order and sorted within them; the rows
of earlier partitions, a sum over as many numbers as there are partitions, are
added to each row's place in its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.operators.reuse import materialize

#: Spark's increasing ids hold the partition above these bits and the place in it below.
PLACE_BITS = 33


def number_rows(df: DataFrame, order: list[str], number: str = "number") -> DataFrame:
    """``df`` with its rows numbered from 0 by ascending ``order``, nulls first.

    Rows with equal values are numbered in any order, but each once, and the
    numbers stay the same however often the result is read.
    """
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id())
    placed = materialize(placed).withColumn("_part", F.shiftright("_id", PLACE_BITS))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size")) \
        .select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    # One row for each partition, so never large.
    return placed.join(F.broadcast(sizes), "_part").select(
        *df.columns, (F.col("_before") + F.col("_id").bitwiseAND((1 << PLACE_BITS) - 1)).alias(number))
