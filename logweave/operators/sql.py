"""SQL text over DataFrames registered as temporary views.

The same call serves batch and streaming DataFrames: a streaming view
queried with SQL is itself a streaming DataFrame.  View names are
case-insensitive, as in Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    """Register each keyword argument as a temporary view, then run ``text``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)
