"""Distributed prefix aggregates over an ordered key.

A running aggregate over a whole table ordered by one key is usually
written as a window without partitioning, which puts every row in one
task.  Here the keys are cut into blocks: each block's maximum is
computed, a prefix over the (much smaller) table of blocks carries the
maximum of all earlier blocks in, and a window partitioned by block
finishes the job, so rows stay spread over the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4096


def max_before(df: DataFrame, order: str, value: str, out: str, block: int = BLOCK) -> DataFrame:
    """Add ``out``: the maximum of ``value`` over rows whose ``order`` is smaller.

    ``order`` must be an integer key, unique per row.  Null for the first row.
    """
    keyed = df.withColumn("_block", F.floor(F.col(order) / block))
    block_max = keyed.groupBy("_block").agg(F.max(value).alias("_block_max"))
    earlier_blocks = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = block_max.select("_block", F.max("_block_max").over(earlier_blocks).alias("_carried"))
    within = Window.partitionBy("_block").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (keyed.join(carried, "_block")
            .withColumn(out, F.greatest(F.col("_carried"), F.max(value).over(within)))
            .drop("_block", "_carried"))
