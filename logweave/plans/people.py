"""People files (``name;age;hobby``, no header) and the hobby ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.parse import SIGNED_DIGITS_PATTERN, strict_int
from logweave.functions.text import field, split_all
from logweave.session import job_folder, table_path
from logweave.sources.files import load_table
from logweave.streaming.runner import drain
from logweave.streaming.sources import parquet_stream

PEOPLE_SCHEMA = "name string, age int, hobby string"
YOUNGER_THAN = 25


def parse_people(lines: DataFrame, column: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """``name, age, hobby`` per non-empty line, split on ';' without quoting.

    Age is an optional '-' and digits within 32 bits, else null; hobby is
    null when the line has fewer than three fields; later fields are ignored.
    """
    parts = split_all(F.col(column), ";")
    return lines.where(F.col(column) != "").select(
        *keep, field(parts, 1).alias("name"),
        strict_int(field(parts, 2), SIGNED_DIGITS_PATTERN).alias("age"),
        field(parts, 3).alias("hobby"))


def hobby_ranking(people: DataFrame, below_age: int = YOUNGER_THAN) -> DataFrame:
    """People younger than ``below_age`` per hobby, most first; ties by hobby."""
    return (people.where((F.col("age") < below_age) & F.col("hobby").isNotNull())
            .groupBy("hobby").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc("hobby")))


def hobby_people_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed people rows of ``hobby_files`` with their file and line."""
    return parse_people(load_table(spark, tables_dir, "hobby_files"), keep=("path", "line_no"))


def hobby_ranking_stream(spark: SparkSession, tables_dir: str, job_dir: str | None = None) -> DataFrame:
    """Hobby ranking over the people files read as a stream, full ranking each trigger."""
    lines = parquet_stream(spark, table_path(tables_dir, "hobby_files"))
    ranking = hobby_ranking(parse_people(lines))
    result = drain(ranking, job_folder(spark, "hobby_ranking", job_dir), "complete")
    return result.orderBy(F.desc("count"), F.asc("hobby"))


# DuckDB SQL stating the result, over ``hobby_files``: typed people rows.
HOBBY_PEOPLE_PARSE_SQL = r"""
WITH t AS (SELECT path, line_no, string_split(value, ';') AS p FROM hobby_files WHERE value <> '')
SELECT path, line_no, p[1] AS name,
       CASE WHEN regexp_full_match(p[2], '-?[0-9]+') THEN TRY_CAST(p[2] AS INTEGER) END AS age,
       p[3] AS hobby
FROM t
"""

# DuckDB SQL stating the result: hobbies of people younger than 25, most first.
HOBBY_RANKING_SQL = f"""
WITH p AS ({HOBBY_PEOPLE_PARSE_SQL})
SELECT hobby, count(*)::BIGINT AS count FROM p WHERE age < 25 AND hobby IS NOT NULL
GROUP BY hobby ORDER BY count DESC, hobby ASC
"""
