"""Search clicks over several days: sessions, follow-up searches and returning users.

``click_days`` holds one click log per day; a line gives the time of day and
the day of its file completes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.parse import text_utc_timestamp
from logweave.operators.following import with_next
from logweave.operators.rank import top_k_per_group
from logweave.plans.clicks import CLICK_LOG_PARSE_SQL, parse_clicks
from logweave.sources.files import load_table

PAUSE_SECONDS = 1800


def timed_clicks(clicks: DataFrame) -> DataFrame:
    """``user_id, query, time`` of clicks whose time of day reads ``HH:mm:ss``."""
    clock = F.when(F.length("query_time") == 8, F.col("query_time"))
    time = text_utc_timestamp(F.concat(F.date_format("log_date", "yyyy-MM-dd "), clock))
    return clicks.select("user_id", "query", time.alias("time")).where(F.col("time").isNotNull())


def session_lengths(clicks: DataFrame, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """Clicks and duration of every session; a longer pause than ``pause_seconds`` ends one.

    Clicks are first counted per user and second, so even a crawler brings few
    rows to the sessions.  Times are whole seconds: half a second on top of
    the pause lets a pause of exactly that length go on.
    """
    seconds = clicks.groupBy("user_id", "time").agg(F.count(F.lit(1)).alias("_clicks"))
    gap = f"{pause_seconds} seconds 500 milliseconds"
    return (seconds.groupBy("user_id", F.session_window("time", gap).alias("_session"))
            .agg(F.min("time").alias("session_start"), F.sum("_clicks").alias("clicks"),
                 (F.unix_seconds(F.max("time")) - F.unix_seconds(F.min("time"))).alias("duration_s"))
            .drop("_session"))


def next_queries(clicks: DataFrame, k: int = 5, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """Per query, the ``k`` queries that most users went on to in the same session."""
    # Repeated clicks stay: they follow each other and are no move.
    steps = with_next(clicks.select("user_id", "time", "query"), ["user_id"], ["time", "query"],
                      F.struct("time", "query"), "_next")
    pause = F.unix_seconds("_next.time") - F.unix_seconds("time")
    moves = (steps.where((pause <= pause_seconds) & (F.col("_next.query") != F.col("query")))
             .select("user_id", "query", F.col("_next.query").alias("next_query")).distinct())
    users = moves.groupBy("query", "next_query").agg(F.count(F.lit(1)).alias("users"))
    ranked = top_k_per_group(users, ["query"], k, [F.desc("users"), F.asc("next_query")])
    return ranked.select("query", F.col("rank").cast("int"), "next_query", "users")


def retention(clicks: DataFrame) -> DataFrame:
    """Users by day of first click and days since, counted on each day they are active."""
    days = clicks.where(F.col("log_date").isNotNull()).groupBy("user_id").agg(
        F.collect_set("log_date").alias("_days"), F.min("log_date").alias("first_day"))
    active = days.select("first_day", F.explode("_days").alias("_day"))
    return (active.groupBy("first_day", F.date_diff("_day", "first_day").alias("days_later"))
            .agg(F.count(F.lit(1)).alias("users")))


def _clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_clicks(load_table(spark, tables_dir, "click_days"), keep=("log_date",)).kept


def click_session_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's sessions, cut at pauses of more than 30 minutes."""
    return session_lengths(timed_clicks(_clicks(spark, tables_dir)))


def click_next_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five most common follow-up searches of every query."""
    return next_queries(timed_clicks(_clicks(spark, tables_dir)))


def click_user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each day's new users come back, and after how many days."""
    return retention(_clicks(spark, tables_dir))


# DuckDB SQL stating the result, over ``click_days``: parsed clicks with their day.
DAY_CLICKS_SQL = (CLICK_LOG_PARSE_SQL.replace("FROM click_log", "FROM click_days")
                  .replace("AS p\n", "AS p, log_date\n").replace("SELECT len(p)", "SELECT log_date, len(p)")
                  .replace("SELECT query_time", "SELECT log_date, query_time"))

# DuckDB SQL stating the result: timed clicks, numbered by session of their user.
SESSION_CLICKS_SQL = rf"""
WITH c AS ({DAY_CLICKS_SQL}),
t AS (SELECT user_id, query, CAST(log_date AS DATE) + CAST(query_time AS TIME) AS time FROM c
      WHERE log_date IS NOT NULL AND regexp_full_match(query_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')),
g AS (SELECT *, coalesce(time - lag(time) OVER (PARTITION BY user_id ORDER BY time, query)
                         > INTERVAL 30 MINUTE, true) AS fresh FROM t)
SELECT user_id, query, time, sum(fresh::INT) OVER (PARTITION BY user_id ORDER BY time, query
                                                   ROWS UNBOUNDED PRECEDING) AS session FROM g
"""

# DuckDB SQL stating the result: clicks and duration of every session.
CLICK_SESSION_LENGTHS_SQL = f"""
WITH s AS ({SESSION_CLICKS_SQL})
SELECT user_id, min(time) AS session_start, count(*)::BIGINT AS clicks,
       date_diff('second', min(time), max(time))::BIGINT AS duration_s
FROM s GROUP BY user_id, session
"""

# DuckDB SQL stating the result: five most common follow-up searches per query.
CLICK_NEXT_QUERIES_SQL = f"""
WITH s AS ({SESSION_CLICKS_SQL}),
m AS (SELECT user_id, query, lead(query) OVER (PARTITION BY user_id, session ORDER BY time, query) AS next_query
      FROM s),
u AS (SELECT query, next_query, count(DISTINCT user_id)::BIGINT AS users FROM m
      WHERE query <> next_query GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY query ORDER BY users DESC, next_query)::INT AS rank FROM u)
SELECT query, rank, next_query, users FROM r WHERE rank <= 5
"""

# DuckDB SQL stating the result: returning users by first day and days since.
CLICK_USER_RETENTION_SQL = f"""
WITH d AS (SELECT DISTINCT user_id, log_date FROM ({DAY_CLICKS_SQL}) WHERE log_date IS NOT NULL),
f AS (SELECT log_date, min(log_date) OVER (PARTITION BY user_id) AS first_day FROM d)
SELECT first_day, date_diff('day', first_day, log_date)::INT AS days_later, count(*)::BIGINT AS users
FROM f GROUP BY ALL
"""
