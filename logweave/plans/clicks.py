"""Search-engine click logs: parsing, term segmentation and click reports.

A raw line is ``HH:mm:ss<TAB>user_id<TAB>[query]<TAB>result_rank click_rank<TAB>url``:
six white-space separated fields once trimmed.  A query holding a space
makes seven fields and the line is set aside.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from logweave.functions.text import WHITESPACE
from logweave.operators.quarantine import Parsed
from logweave.operators.records import parse_records
from logweave.operators.rank import top_k, top_k_per_group
from logweave.operators.segment import Segmenter, segment, with_pieces
from logweave.operators.together import closest_partners, pair_weights
from logweave.session import run_folder
from logweave.sources.files import load_table

CLICK_SCHEMA = StructType([
    StructField("query_time", StringType()),
    StructField("user_id", StringType()),
    StructField("query", StringType()),
    StructField("result_rank", IntegerType()),
    StructField("click_rank", IntegerType()),
    StructField("url", StringType()),
])
CLICK_COLUMNS = CLICK_SCHEMA.fieldNames()


def parse_clicks(lines: DataFrame, column: str = "value", keep: tuple[str, ...] = ()) -> Parsed:
    """Typed clicks from raw lines, with the lines that do not parse.

    Brackets are removed from the query; case and Unicode are kept.  Both
    ranks must be decimal 32-bit integers with an optional sign.  A trimmed
    line split on white-space runs has no trailing empty field, so the
    field count is the array size.  ``keep`` columns of the input are carried along.
    """
    parsed = parse_records(lines, f"[{WHITESPACE}]+", CLICK_SCHEMA, column, keep,
                           count_trailing_empty=True)
    return Parsed(parsed.rows.withColumn("query", F.translate("query", "[]", "")), [*keep, *CLICK_COLUMNS], keep)


def hour_of(query_time: str = "query_time"):
    """Integer hour from the first two characters of the time, null unless two ASCII digits."""
    head = F.substring(F.col(query_time), 1, 2)
    return F.when(head.rlike("^[0-9]{2}$"), head.cast("int"))


def dictionary(lexicon: DataFrame) -> DataFrame:
    """The segmentation dictionary: the lexicon's ``term`` entries."""
    return lexicon.where(F.col("kind") == "term").select("term")


def query_terms(clicks: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One row per dictionary piece of each click's query, ``position`` from 1."""
    return segment(clicks, "query", dictionary(lexicon), out_col="term", position_col="position")


def term_counts(clicks: DataFrame, lexicon: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences of every term over all clicks, per ``keys``: ``*keys, term, count``.

    Clicks are first counted per (keys, query), combining on the map side,
    so each distinct query is segmented once and its terms are weighted by
    its clicks; a popular query costs one segmentation, not one per click.
    """
    per_query = clicks.groupBy(*keys, "query").agg(F.count(F.lit(1)).alias("_clicks"))
    terms = query_terms(per_query, lexicon)
    return terms.groupBy(*keys, "term").agg(F.sum("_clicks").alias("count"))


def related_terms(clicks: DataFrame, lexicon: DataFrame | None = None, k: int = 5,
                  segmenter: Callable[[], Segmenter] | None = None) -> DataFrame:
    """For each term the ``k`` others that occur in the queries of most clicks with it.

    Queries are cut by the dictionary of ``lexicon``, or by ``segmenter`` (see
    ``operators.segment.with_pieces``).  Each distinct query is cut and
    paired once, with its clicks as the weight.
    """
    per_query = clicks.groupBy("query").agg(F.count(F.lit(1)).alias("clicks"))
    cut = with_pieces(per_query, "query", None if segmenter else dictionary(lexicon), segmenter=segmenter)
    related = closest_partners(pair_weights(cut, "pieces", "clicks"), "clicks", k)
    return related.select(F.col("item").alias("term"), F.col("rank").cast("int"),
                          F.col("partner").alias("related_term"), "clicks")


def top_keywords(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent terms of ``term, count`` rows; ties by term."""
    return top_k(counts, k, [F.desc("count"), F.asc("term")])


def user_query_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per distinct ``(user_id, query)``."""
    return clicks.groupBy("user_id", "query").agg(F.count(F.lit(1)).alias("clicks"))


def count_stats(pair_counts: DataFrame) -> DataFrame:
    """Largest, smallest and mean clicks per pair, one row (nulls when empty)."""
    return pair_counts.agg(F.max("clicks").alias("max_clicks"), F.min("clicks").alias("min_clicks"),
                           F.avg("clicks").alias("avg_clicks"))


def top_queries(clicks: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` queries with most clicks (not distinct users); ties by query."""
    totals = clicks.groupBy("query").agg(F.count(F.lit(1)).alias("total"))
    return top_k(totals, k, [F.desc("total"), F.asc("query")])


def hourly_traffic(clicks: DataFrame) -> DataFrame:
    """Clicks per hour of day that occurs, busiest first."""
    return (clicks.select(hour_of().alias("hour")).where(F.col("hour").isNotNull())
            .groupBy("hour").agg(F.count(F.lit(1)).alias("total"))
            .orderBy(F.desc("total"), F.asc("hour")))


def hourly_top_keywords(clicks: DataFrame, lexicon: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent terms of every hour, ranked 1..k; ties by term."""
    with_hour = clicks.select(hour_of().alias("hour"), "query").where(F.col("hour").isNotNull())
    counts = term_counts(with_hour, lexicon, ("hour",))
    ranked = top_k_per_group(counts, ["hour"], k, [F.desc("count"), F.asc("term")])
    return ranked.select("hour", F.col("rank").cast("int"), "term", "count")


def query_users(clicks: DataFrame) -> DataFrame:
    """Clicks and distinct users per query."""
    return clicks.groupBy("query").agg(F.count(F.lit(1)).alias("clicks"),
                                       F.count_distinct("user_id").alias("users"))


def top_users(clicks: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with most clicks and their distinct queries; ties by user."""
    per_user = clicks.groupBy("user_id").agg(F.count(F.lit(1)).alias("clicks"),
                                             F.count_distinct("query").alias("queries"))
    return top_k(per_user, k, [F.desc("clicks"), F.asc("user_id")])


def user_query_lists(clicks: DataFrame) -> DataFrame:
    """Every user with the sorted list of distinct queries they clicked.

    Pairs are made distinct first, a shuffle on ``(user_id, query)`` that
    spreads a heavy user over many tasks; only the distinct queries of a
    user, which its output row holds anyway, then meet in one task.
    """
    pairs = clicks.select("user_id", "query").distinct()
    return (pairs.groupBy("user_id")
            .agg(F.array_sort(F.collect_list("query")).alias("queries"))
            .withColumn("n_queries", F.size("queries").cast("bigint")))


def rank_report(clicks: DataFrame) -> DataFrame:
    """Per result rank: clicks, their share of all clicks, and the mean click order.

    Shows how strongly clicks concentrate on the first results.  The share
    divides by a total taken over the per-rank rows, a table as small as
    the number of ranks.
    """
    per_rank = clicks.groupBy("result_rank").agg(F.count(F.lit(1)).alias("clicks"),
                                                 F.avg("click_rank").alias("avg_click_rank"))
    everything = Window.partitionBy()
    return per_rank.select("result_rank", "clicks",
                           (F.col("clicks") / F.sum("clicks").over(everything)).alias("share"),
                           "avg_click_rank")


def _clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_clicks(load_table(spark, tables_dir, "click_log")).kept


def _lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "lexicon")


def click_log_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed click records of ``click_log``, stored with the quarantine of malformed lines."""
    parsed = parse_clicks(load_table(spark, tables_dir, "click_log"))
    return parsed.store(os.path.join(run_folder(spark, "click_log_parse"), "clicks"))


def click_query_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionary terms of every click's query, one row per occurrence."""
    terms = query_terms(_clicks(spark, tables_dir), _lexicon(spark, tables_dir))
    return terms.select("user_id", "query", "position", "term")


def click_top_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most frequent search terms over all clicks."""
    return top_keywords(term_counts(_clicks(spark, tables_dir), _lexicon(spark, tables_dir)))


def click_related_terms(spark: SparkSession, tables_dir: str,
                        segmenter: Callable[[], Segmenter] | None = None) -> DataFrame:
    """Five terms most often searched together with each term, for related searches."""
    return related_terms(_clicks(spark, tables_dir), _lexicon(spark, tables_dir), segmenter=segmenter)


def click_user_query_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per user and query."""
    return user_query_counts(_clicks(spark, tables_dir))


def click_count_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest, smallest and mean clicks per user and query pair."""
    return count_stats(user_query_counts(_clicks(spark, tables_dir)))


def click_top_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fifty queries with the most clicks."""
    return top_queries(_clicks(spark, tables_dir))


def click_hourly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per hour of the day, busiest first."""
    return hourly_traffic(_clicks(spark, tables_dir))


def click_hourly_top_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three most frequent terms of every hour."""
    return hourly_top_keywords(_clicks(spark, tables_dir), _lexicon(spark, tables_dir))


def click_query_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks and distinct users per query."""
    return query_users(_clicks(spark, tables_dir))


def click_top_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten users with the most clicks."""
    return top_users(_clicks(spark, tables_dir))


def click_rank_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks, share of clicks and mean click order per result rank."""
    return rank_report(_clicks(spark, tables_dir))


def click_user_query_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct queries of every user as a sorted list."""
    return user_query_lists(_clicks(spark, tables_dir))


# DuckDB SQL stating the result, over ``click_log``: the parsed clicks.
CLICK_LOG_PARSE_SQL = r"""
WITH t AS (
  SELECT regexp_split_to_array(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                               '[ \t\n\x0B\f\r]+') AS p
  FROM click_log
), typed AS (
  SELECT len(p) AS nf, p[1] AS query_time, p[2] AS user_id,
         replace(replace(p[3], '[', ''), ']', '') AS query,
         CASE WHEN regexp_full_match(p[4], '[+-]?[0-9]+') THEN TRY_CAST(p[4] AS INTEGER) END AS result_rank,
         CASE WHEN regexp_full_match(p[5], '[+-]?[0-9]+') THEN TRY_CAST(p[5] AS INTEGER) END AS click_rank,
         p[6] AS url
  FROM t
)
SELECT query_time, user_id, query, result_rank, click_rank, url FROM typed
WHERE nf = 6 AND result_rank IS NOT NULL AND click_rank IS NOT NULL
"""

# DuckDB SQL stating the result: clicks per user and query.
CLICK_USER_QUERY_COUNTS_SQL = f"""
WITH c AS ({CLICK_LOG_PARSE_SQL})
SELECT user_id, query, count(*)::BIGINT AS clicks FROM c GROUP BY user_id, query
"""

# DuckDB SQL stating the result: max, min and mean clicks per user and query pair.
CLICK_COUNT_STATS_SQL = f"""
WITH u AS ({CLICK_USER_QUERY_COUNTS_SQL})
SELECT max(clicks)::BIGINT AS max_clicks, min(clicks)::BIGINT AS min_clicks,
       avg(clicks)::DOUBLE AS avg_clicks FROM u
"""

# DuckDB SQL stating the result: the fifty queries with the most clicks.
CLICK_TOP_QUERIES_SQL = f"""
WITH c AS ({CLICK_LOG_PARSE_SQL})
SELECT query, count(*)::BIGINT AS total FROM c GROUP BY query
ORDER BY total DESC, query ASC LIMIT 50
"""

# DuckDB SQL stating the result: clicks per hour of day.
CLICK_HOURLY_TRAFFIC_SQL = f"""
WITH c AS ({CLICK_LOG_PARSE_SQL})
SELECT CAST(substr(query_time, 1, 2) AS INTEGER) AS hour, count(*)::BIGINT AS total FROM c
WHERE regexp_full_match(substr(query_time, 1, 2), '[0-9]{{2}}')
GROUP BY 1 ORDER BY total DESC, hour ASC
"""

# DuckDB SQL stating the result: clicks and distinct users per query.
CLICK_QUERY_USERS_SQL = f"""
WITH c AS ({CLICK_LOG_PARSE_SQL})
SELECT query, count(*)::BIGINT AS clicks, count(DISTINCT user_id)::BIGINT AS users
FROM c GROUP BY query
"""

# DuckDB SQL stating the result: the ten users with the most clicks.
CLICK_TOP_USERS_SQL = f"""
WITH c AS ({CLICK_LOG_PARSE_SQL})
SELECT user_id, count(*)::BIGINT AS clicks, count(DISTINCT query)::BIGINT AS queries
FROM c GROUP BY user_id ORDER BY clicks DESC, user_id ASC LIMIT 10
"""

# DuckDB SQL stating the result: sorted distinct queries of every user.
CLICK_USER_QUERY_LISTS_SQL = f"""
WITH c AS ({CLICK_LOG_PARSE_SQL})
SELECT user_id, list_sort(list(DISTINCT query)) AS queries,
       count(DISTINCT query)::BIGINT AS n_queries
FROM c GROUP BY user_id
"""

# DuckDB SQL stating the result: clicks, share and mean click order per result rank.
CLICK_RANK_REPORT_SQL = f"""
WITH c AS ({CLICK_LOG_PARSE_SQL}),
r AS (SELECT result_rank, count(*)::BIGINT AS clicks, avg(click_rank)::DOUBLE AS avg_click_rank
      FROM c GROUP BY result_rank)
SELECT result_rank, clicks, clicks / sum(clicks) OVER () AS share, avg_click_rank FROM r
"""

# DuckDB SQL stating the result: dictionary pieces of every click's query, longest term first (with the time).
CLICK_TERM_ROWS_SQL = f"""
WITH d AS (
  SELECT DISTINCT regexp_replace(term, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS term
  FROM lexicon WHERE kind = 'term'
),
p AS (
  SELECT '(' || string_agg(regexp_escape(term), '|' ORDER BY length(term) DESC, term)
         || '|[^ \\t\\n\\x0B\\f\\r])' AS pat
  FROM d WHERE term <> ''
),
c AS ({CLICK_LOG_PARSE_SQL}),
q AS (SELECT DISTINCT query FROM c),
s AS (
  SELECT q.query,
         regexp_extract_all(regexp_replace(q.query, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'),
                            (SELECT pat FROM p), 1) AS pieces
  FROM q
),
t AS (SELECT query, CAST(generate_subscripts(pieces, 1) AS INTEGER) AS position, unnest(pieces) AS term FROM s)
SELECT c.query_time, c.user_id, c.query, t.position, t.term FROM c JOIN t ON c.query = t.query
"""

# DuckDB SQL stating the result: dictionary pieces of every click's query.
CLICK_QUERY_TERMS_SQL = f"""
WITH t AS ({CLICK_TERM_ROWS_SQL})
SELECT user_id, query, position, term FROM t
"""

# DuckDB SQL stating the result: the three most frequent terms of every hour.
CLICK_HOURLY_TOP_KEYWORDS_SQL = f"""
WITH t AS ({CLICK_TERM_ROWS_SQL}),
h AS (SELECT CAST(substr(query_time, 1, 2) AS INTEGER) AS hour, term FROM t
      WHERE regexp_full_match(substr(query_time, 1, 2), '[0-9]{{2}}')),
c AS (SELECT hour, term, count(*)::BIGINT AS count FROM h GROUP BY hour, term),
r AS (SELECT *, row_number() OVER (PARTITION BY hour ORDER BY count DESC, term ASC) AS rank FROM c)
SELECT hour, CAST(rank AS INTEGER) AS rank, term, count FROM r WHERE rank <= 3
"""

# DuckDB SQL stating the result: the ten most frequent terms.
CLICK_TOP_KEYWORDS_SQL = f"""
WITH t AS ({CLICK_QUERY_TERMS_SQL})
SELECT term, count(*)::BIGINT AS count FROM t GROUP BY term ORDER BY count DESC, term ASC LIMIT 10
"""

# DuckDB SQL stating the result: the five terms that share most clicks with each term.
CLICK_RELATED_TERMS_SQL = f"""
WITH n AS (SELECT query, count(*) AS clicks FROM ({CLICK_LOG_PARSE_SQL}) GROUP BY query),
t AS (SELECT DISTINCT query, term FROM ({CLICK_QUERY_TERMS_SQL})),
p AS (SELECT a.term, b.term AS related_term, sum(n.clicks)::BIGINT AS clicks
      FROM t a JOIN t b ON a.query = b.query AND a.term <> b.term JOIN n ON n.query = a.query
      GROUP BY a.term, b.term),
r AS (SELECT *, row_number() OVER (PARTITION BY term ORDER BY clicks DESC, related_term ASC) AS rank FROM p)
SELECT term, CAST(rank AS INTEGER) AS rank, related_term, clicks FROM r WHERE rank <= 5
"""
