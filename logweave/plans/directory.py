"""Reference-data lookups: employee-like records with department names,
and customer name normalisation callable from SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.names import SQL_FUNCTION, normalize_name, register_functions
from logweave.sources.files import load_table

UNKNOWN_DEPARTMENT = "未知"  # the label for records without a department ("unknown")


def lookup(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
           how: str = "inner", defaults: dict[str, str] | None = None) -> DataFrame:
    """Equi-join ``left`` to ``right``; with ``how='left'`` unmatched rows get ``defaults``.

    Null keys never match.  The optimizer picks the join strategy from the
    table sizes it knows (broadcasting a small side).
    """
    joined = left.join(right, left[left_key] == right[right_key], how)
    for column, value in (defaults or {}).items():
        joined = joined.withColumn(column, F.when(right[right_key].isNull(), value).otherwise(F.col(column)))
    return joined


def _people_and_departments(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    suppliers = load_table(spark, tables_dir, "supplier").select("s_suppkey", "s_name", "s_nationkey")
    nations = load_table(spark, tables_dir, "nation").select("n_nationkey", "n_name")
    return suppliers, nations


def supplier_nation_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suppliers with the name of their nation, matches only."""
    suppliers, nations = _people_and_departments(spark, tables_dir)
    return lookup(suppliers, nations, "s_nationkey", "n_nationkey").select("s_suppkey", "s_name", "n_name")


def supplier_nation_left_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every supplier with its nation name, or the unknown label."""
    suppliers, nations = _people_and_departments(spark, tables_dir)
    joined = lookup(suppliers, nations.withColumnRenamed("n_name", "dept_name"),
                    "s_nationkey", "n_nationkey", "left", {"dept_name": UNKNOWN_DEPARTMENT})
    return joined.select("s_suppkey", "s_name", "dept_name")


def normalized_names(customers: DataFrame, key: str = "c_custkey", name: str = "c_name") -> DataFrame:
    """``key, name_norm`` with names trimmed and upper-cased."""
    return customers.select(key, normalize_name(name).alias("name_norm"))


def customer_name_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer names normalised by the SQL-registered function."""
    register_functions(spark)
    load_table(spark, tables_dir, "customer").createOrReplaceTempView("customer_names")
    return spark.sql(f"SELECT c_custkey, {SQL_FUNCTION}(c_name) AS name_norm FROM customer_names")


# DuckDB SQL stating the result: suppliers with their nation name.
SUPPLIER_NATION_JOIN_SQL = """
SELECT s_suppkey, s_name, n_name FROM supplier JOIN nation ON s_nationkey = n_nationkey
"""

# DuckDB SQL stating the result: every supplier with its nation name or the unknown label.
SUPPLIER_NATION_LEFT_DEFAULT_SQL = """
SELECT s_suppkey, s_name, coalesce(n_name, '未知') AS dept_name
FROM supplier LEFT JOIN nation ON s_nationkey = n_nationkey
"""

# DuckDB SQL stating the result: trimmed, upper-cased customer names (ASCII names).
CUSTOMER_NAME_NORMALIZE_SQL = r"""
SELECT c_custkey, upper(regexp_replace(c_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS name_norm
FROM customer
"""
