"""The next value after each row of a long history.

A window over a whole history puts all rows of a busy key into one task.
Here histories are cut into hours: rows look ahead within their hour, and
only one row per key and hour is needed to look beyond it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_next(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, out: str) -> DataFrame:
    """Add ``out``: the first non-null ``value`` among the rows that follow, null if none does.

    Rows of the same ``keys`` (null equals null) follow each other by the columns ``order``,
    of which the first is a timestamp and none may be null.
    """
    # Null keys equal each other as fields of a struct.  The hours and the join use the rows as they are dealt here.
    hour = F.date_trunc("hour", order[0]).alias("_hour")
    dealt = df.select(F.struct(*keys, hour).alias("_part"), *[c for c in df.columns if c not in keys]).repartition("_part")
    rows = dealt.withColumns({k: F.col("_part")[k] for k in keys}).withColumn("_value", value)
    before = (Window.unboundedPreceding, -1)
    within = Window.partitionBy("_part").orderBy(*[F.desc(c) for c in order]).rowsBetween(*before)
    here = rows.withColumn("_next", F.last("_value", ignorenulls=True).over(within))
    hours = rows.groupBy("_part").agg(
        F.min(F.when(F.col("_value").isNotNull(), F.struct(*order, "_value")))["_value"].alias("_first"))
    beyond = Window.partitionBy(*keys).orderBy(F.desc("_hour")).rowsBetween(*before)
    later = hours.select("_part.*", "_first").select(
        F.struct(*keys, "_hour").alias("_part"), F.last("_first", ignorenulls=True).over(beyond).alias("_later"))
    return here.join(later.where(F.col("_later").isNotNull()), "_part", "left").select(
        *df.columns, F.coalesce("_next", "_later").alias(out))
