"""Aggregations whose meaning goes beyond a single built-in call."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.parse import mean_half_up


def total(df: DataFrame, column: str, alias: str = "total") -> DataFrame:
    """Whole-table sum as one row; 0 (not null) when the table is empty."""
    return df.agg(F.coalesce(F.sum(column), F.lit(0)).alias(alias))


def group_values(df: DataFrame, key: str, column: str) -> DataFrame:
    """Each key's values gathered into ``values`` and reduced to their ``sum``.

    Gathering keeps every value of a group in one task; prefer a plain
    ``groupBy().sum()`` (partially combined before the shuffle) unless the
    list itself is wanted.
    """
    gathered = df.groupBy(key).agg(F.collect_list(column).alias("values"))
    return gathered.withColumn("sum", F.aggregate("values", F.lit(0).cast("bigint"),
                                                   lambda acc, v: acc + v.cast("bigint")))


def mean_by(df: DataFrame, keys: Sequence[str], column: str, min_count: int = 0,
            inclusive: bool = False, places: int = 2) -> DataFrame:
    """Rows and mean (rounded half up) per key, keeping keys above ``min_count`` rows."""
    count = F.col("count")
    keep = count >= min_count if inclusive else count > min_count
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"),
                                  mean_half_up(column, places).alias("mean"))
            .where(keep))
