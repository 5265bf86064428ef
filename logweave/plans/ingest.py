"""Per-source ingest report: records read, parsed and set aside."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.plans.calls import CALL_PARSE_SQL, parse_calls
from logweave.plans.clicks import CLICK_LOG_PARSE_SQL, parse_clicks
from logweave.plans.ratings import RATING_PARSE_SQL, parse_ratings
from logweave.plans.search import SEARCH_PARSE_SQL, parse_searches
from logweave.sources.files import load_table

PARSERS = {
    "click_log": parse_clicks,
    "rating_log": parse_ratings,
    "search_stream": parse_searches,
    "call_stream": parse_calls,
}


def ingest_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``source, total, kept, dropped`` for each raw log, one scan per source."""
    reports = [parser(load_table(spark, tables_dir, source)).counts()
               .select(F.lit(source).alias("source"), "total", "kept", "dropped")
               for source, parser in PARSERS.items()]
    return reduce(DataFrame.unionByName, reports)


# DuckDB SQL stating the result: rows read, parsed and set aside per raw log.
INGEST_LINE_REPORT_SQL = f"""
WITH k AS (
  SELECT 'click_log' AS source, (SELECT count(*) FROM click_log) AS total,
         (SELECT count(*) FROM ({CLICK_LOG_PARSE_SQL})) AS kept
  UNION ALL
  SELECT 'rating_log', (SELECT count(*) FROM rating_log), (SELECT count(*) FROM ({RATING_PARSE_SQL}))
  UNION ALL
  SELECT 'search_stream', (SELECT count(*) FROM search_stream), (SELECT count(*) FROM ({SEARCH_PARSE_SQL}))
  UNION ALL
  SELECT 'call_stream', (SELECT count(*) FROM call_stream), (SELECT count(*) FROM ({CALL_PARSE_SQL}))
)
SELECT source, total::BIGINT AS total, kept::BIGINT AS kept, (total - kept)::BIGINT AS dropped FROM k
"""
