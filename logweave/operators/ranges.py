"""Point-in-range lookup without a nested-loop join.

Each inclusive range ``[lo, hi]`` is expanded to the fixed-width buckets
(``value >> bucket_bits``) it touches; points join on their bucket by
equality and then test the bounds.  The equi-join lets Spark choose: a small
range table is broadcast, a large one shuffled, with hot buckets split by
adaptive execution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def expand_ranges(ranges: DataFrame, lo: str, hi: str, bucket_bits: int) -> DataFrame:
    """One row per (range, bucket) pair; ``_bucket`` is the bucket number."""
    return ranges.withColumn(
        "_bucket", F.explode(F.sequence(F.shiftright(F.col(lo), bucket_bits),
                                        F.shiftright(F.col(hi), bucket_bits))))


def range_lookup(points: DataFrame, point: str, ranges: DataFrame, lo: str, hi: str,
                 payload: Sequence[str], bucket_bits: int = 16) -> DataFrame:
    """Add ``payload`` columns of the range holding ``point`` to every point row.

    Ranges must not overlap; points in no range (or null) get null payload.
    Every input row is kept exactly once.
    """
    buckets = expand_ranges(ranges.select(lo, hi, *payload).where(F.col(lo) <= F.col(hi)),
                            lo, hi, bucket_bits).select(
        F.col("_bucket"), F.col(lo).alias("_lo"), F.col(hi).alias("_hi"),
        *[F.col(p).alias(f"_r_{p}") for p in payload])
    keyed = points.withColumn("_pbucket", F.shiftright(F.col(point), bucket_bits))
    cond = ((keyed["_pbucket"] == buckets["_bucket"])
            & (keyed[point] >= buckets["_lo"]) & (keyed[point] <= buckets["_hi"]))
    joined = keyed.join(buckets, cond, "left")
    return joined.select(*[keyed[c] for c in points.columns],
                         *[joined[f"_r_{p}"].alias(p) for p in payload])
