"""Encoding table rows as text payloads for publishing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_messages(df: DataFrame, fmt: str = "csv", columns: Sequence[str] | None = None,
                keys: Sequence[str] | None = None, sep: str = ",") -> DataFrame:
    """One ``value`` per row: fields joined by ``sep`` (``csv``) or a JSON object (``json``).

    In ``csv`` a null field is written empty so later fields keep their
    positions; in ``json`` ``keys`` renames the columns (same order).
    """
    columns = list(columns or df.columns)
    if fmt == "csv":
        fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]
        return df.select(F.concat_ws(sep, *fields).alias("value"))
    if fmt == "json":
        names = list(keys or columns)
        return df.select(F.to_json(F.struct(*[F.col(c).alias(n) for c, n in zip(columns, names)]))
                         .alias("value"))
    raise ValueError(f"unknown message format: {fmt}")
