"""Live search logs: parsing, IPv4 region enrichment and keyword trends.

A broker record's value is ``session_id,ip,yyyyMMddHHmmssSSS,keyword``.
Regions come from a table of inclusive, non-overlapping address ranges
whose ``region`` reads ``country|area|province|city|isp`` with ``0`` for an
unknown part.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from logweave.functions.parse import compact_utc_timestamp, ipv4_number
from logweave.operators.layout import along_curve
from logweave.operators.quarantine import OK, Parsed
from logweave.operators.records import TEXT, parse_records
from logweave.operators.rank import top_k_per_group
from logweave.operators.ranges import range_lookup
from logweave.operators.reuse import cached
from logweave.session import job_folder, run_folder, table_path
from logweave.sources import merged
from logweave.sources.files import load_table
from logweave.streaming.runner import drain, last_batch, run_available
from logweave.streaming.sinks import batch_tables, batch_text_folders, with_batch_time
from logweave.streaming.sources import parquet_stream

SEARCH_SCHEMA = StructType([
    StructField("session_id", StringType()),
    StructField("ip", StringType()),
    StructField("sent_at", StringType()),
    StructField("keyword", StringType()),
])
SEARCH_COLUMNS = ["partition", "offset", "session_id", "ip", "event_time", "keyword"]
ARCHIVE_COLUMNS = [*SEARCH_COLUMNS, "province", "city"]
ARCHIVE_SCHEMA = ("partition int, offset bigint, session_id string, ip string, event_time timestamp, keyword string, "
                  "province string, city string")
LOOSE_FILES = 64
UNKNOWN = "0"
SESSION_REGISTERS = 14
#: Addresses that the summary of an hour holds at most.  Counts are then off by about 0.02 % of all searches.
TRACKED_SENDERS = 10_000
#: Addresses with a larger share of the searches are listed as heavy; none with a clearly smaller one is.
HEAVY_SHARE = 0.0075


def parse_searches(records: DataFrame, column: str = "value") -> Parsed:
    """Typed searches from broker records, with the records that do not parse.

    A record needs exactly four comma-separated fields once trimmed
    (trailing empty fields not counted).  Fields are kept as sent; the time
    is read in UTC and is null when it does not have the compact form.
    ``ingest_ts`` and the trimmed ``message`` are carried along for
    arrival-time windows and enrichment.
    """
    parsed = parse_records(records, ",", SEARCH_SCHEMA, column,
                           keep=("partition", "offset", "ingest_ts"))
    rows = (parsed.rows.withColumnRenamed(TEXT, "message")
            .withColumn("event_time", compact_utc_timestamp(F.col("sent_at"))))
    return Parsed(rows, SEARCH_COLUMNS, ("partition", "offset"))


def _region_part(region: Column, n: int) -> Column:
    return F.coalesce(F.get(F.split(region, r"\|"), n - 1), F.lit(UNKNOWN))


def address_ranges(ranges: DataFrame) -> DataFrame:
    """``lo, hi, province, city`` from dotted ranges; province and city are parts 3 and 4."""
    return ranges.select(ipv4_number("start_ip").alias("lo"), ipv4_number("end_ip").alias("hi"),
                         _region_part(F.col("region"), 3).alias("province"),
                         _region_part(F.col("region"), 4).alias("city")) \
        .where(F.col("lo").isNotNull() & F.col("hi").isNotNull())


def locate(searches: DataFrame, ranges: DataFrame, ip_col: str = "ip") -> DataFrame:
    """Add ``ip_number``, ``province`` and ``city`` to every row.

    Invalid addresses and addresses in no range get ``'0'``, the region
    table's own mark for unknown.
    """
    points = searches.withColumn("ip_number", ipv4_number(ip_col))
    located = range_lookup(points, "ip_number", address_ranges(ranges), "lo", "hi",
                           ["province", "city"])
    return (located.withColumn("province", F.coalesce("province", F.lit(UNKNOWN)))
            .withColumn("city", F.coalesce("city", F.lit(UNKNOWN))))


def geo_messages(located: DataFrame) -> DataFrame:
    """The trimmed message with ``,province,city`` appended, as ``value``."""
    return located.select(F.concat_ws(",", "message", "province", "city").alias("value"))


def province_traffic(located: DataFrame) -> DataFrame:
    """Searches per (province, city), unknown senders included."""
    return located.groupBy("province", "city").agg(F.count(F.lit(1)).alias("searches"))


def province_top_keywords(located: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most searched keywords of every province, ranked; ties by keyword."""
    counts = located.groupBy("province", "keyword").agg(F.count(F.lit(1)).alias("count"))
    ranked = top_k_per_group(counts, ["province"], k, [F.desc("count"), F.asc("keyword")])
    return ranked.select("province", F.col("rank").cast("int"), "keyword", "count")


def distinct_sessions(searches: DataFrame, log_registers: int = SESSION_REGISTERS) -> DataFrame:
    """Estimated distinct sessions per keyword, in one pass.

    Each keyword has a HyperLogLog sketch of at most ``2 ** log_registers``
    registers, merged across tasks, so a popular keyword costs no more memory
    than that; small groups are kept as plain lists and come out exact.
    """
    sketch = F.hll_sketch_agg("session_id", F.lit(log_registers))
    return searches.groupBy("keyword").agg(F.hll_sketch_estimate(sketch).alias("sessions"))


def keyword_windows(searches: DataFrame, time_col: str, size: str, slide: str | None = None,
                    with_end: bool = True) -> DataFrame:
    """Searches per keyword in epoch-aligned half-open windows of ``time_col``."""
    w = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    counts = (searches.where(F.col(time_col).isNotNull())
              .groupBy(w.alias("w"), "keyword").agg(F.count(F.lit(1)).alias("count")))
    cols = [F.col("w.start").alias("window_start")]
    if with_end:
        cols.append(F.col("w.end").alias("window_end"))
    return counts.select(*cols, "keyword", "count")


def hourly_traffic(searches: DataFrame) -> DataFrame:
    """Searches per hour of event time (UTC), busiest first; records without a time are left out."""
    return (searches.where(F.col("event_time").isNotNull())
            .groupBy(F.date_trunc("hour", "event_time").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("searches"))
            .orderBy(F.desc("searches"), F.asc("hour_start")))


def trending_totals(searches: DataFrame) -> DataFrame:
    """Searches per keyword since the start (batch or running stream)."""
    return searches.groupBy("keyword").agg(F.count(F.lit(1)).alias("count"))


def _parsed(spark: SparkSession, tables_dir: str) -> Parsed:
    return parse_searches(load_table(spark, tables_dir, "search_stream"))


def _located(spark: SparkSession, tables_dir: str) -> DataFrame:
    searches = _parsed(spark, tables_dir).rows.where(F.col(OK))
    return locate(searches, load_table(spark, tables_dir, "ip_ranges"))


def search_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed searches of ``search_stream``, stored with the quarantine of malformed records."""
    return _parsed(spark, tables_dir).store(os.path.join(run_folder(spark, "search_parse"), "searches"))


def search_ip_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Province and city of every search's address."""
    return _located(spark, tables_dir).select("partition", "offset", "ip", "ip_number",
                                              "province", "city")


def search_province_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches per province and city of the sender."""
    return province_traffic(_located(spark, tables_dir))


def search_province_top_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five most searched keywords of every province."""
    return province_top_keywords(_located(spark, tables_dir))


def search_distinct_sessions_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct sessions per keyword."""
    return distinct_sessions(_parsed(spark, tables_dir).kept)


def search_keyword_event_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches per keyword in ten-minute windows of event time."""
    return keyword_windows(_parsed(spark, tables_dir).kept, "event_time", "10 minutes",
                           with_end=False)


def search_hourly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches per hour of the time they happened, busiest first."""
    return hourly_traffic(_parsed(spark, tables_dir).kept)


def archive_searches(located: DataFrame, store: str, most_files: int = LOOSE_FILES) -> None:
    """Add the searches that ``store`` lacks, by partition and offset; loading them again adds nothing.

    Only those two columns of the store are read.  Once more than ``most_files`` files have been added,
    they are merged and arranged so that a keyword or a span of time is found in a small part.
    """
    spark = located.sparkSession
    held = merged.read(spark, store, ARCHIVE_SCHEMA).select("partition", "offset")
    new = located.dropDuplicates(["partition", "offset"]).join(held, ["partition", "offset"], "left_anti")
    merged.append(new.select(*ARCHIVE_COLUMNS).hint("rebalance"), store)
    if merged.loose_files(spark, store) > most_files:
        merged.merge(spark, store, ARCHIVE_SCHEMA, lambda rows: along_curve(rows, "keyword", "event_time"))


def find_searches(spark: SparkSession, store: str) -> DataFrame:
    """Archived searches, to be filtered by ``keyword`` or ``event_time``."""
    return merged.read(spark, store, ARCHIVE_SCHEMA)


def search_lookup_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All searches with province and city, archived for quick lookups by keyword or time."""
    store = run_folder(spark, "search_lookup_store")
    archive_searches(_located(spark, tables_dir), store, most_files=0)
    return find_searches(spark, store)


def hourly_senders(searches: DataFrame, tracked: int = TRACKED_SENDERS) -> DataFrame:
    """Searches per hour of arrival, and a summary of their most frequent addresses (batch or running stream).

    The summary holds at most ``tracked`` addresses, however many occur.
    """
    return (searches.groupBy(F.window("ingest_ts", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k_accumulate(ip, {tracked})").alias("senders"))
            .select(F.col("w.start").alias("window_start"), "total", "senders"))


def heavy_senders(hours: DataFrame, period: Column, name: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Addresses with more than ``share`` of the searches in each ``period`` of ``window_start``.

    Only the hourly summaries are read; those of one period are combined.
    """
    most = int(2 / share)  # More than there can be, even with counts a little too high.
    combined = hours.groupBy(period.alias(name)).agg(
        F.sum("total").alias("total"), F.expr("approx_top_k_combine(senders)").alias("senders"))
    listed = combined.select(name, "total", F.expr(f"inline(approx_top_k_estimate(senders, {most}))"))
    return listed.where(F.col("count") > F.col("total") * share).select(
        name, F.col("item").alias("ip"), F.col("count").alias("searches"))


def search_heavy_senders(spark: SparkSession, tables_dir: str, job_dir: str | None = None) -> DataFrame:
    """Addresses that send an outsized share of an hour's searches, from the summaries that a stream keeps."""
    records = parquet_stream(spark, table_path(tables_dir, "search_stream"))
    hours = drain(hourly_senders(parse_searches(records).valid),
                  job_folder(spark, "search_heavy_senders", job_dir), "update", ["window_start"])
    return heavy_senders(hours, F.col("window_start"), "window_start")


def search_trending_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches per keyword in 4-second arrival windows sliding every 2 seconds."""
    searches = _parsed(spark, tables_dir).rows.where(F.col(OK))
    return keyword_windows(searches, "ingest_ts", "4 seconds", "2 seconds")


def trending_stream(records: DataFrame) -> DataFrame:
    """Running searches per keyword, most searched first (complete mode)."""
    searches = parse_searches(records).rows.where(F.col(OK))
    return trending_totals(searches).orderBy(F.desc("count"), F.asc("keyword"))


def geo_enrich_stream(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """Enriched messages of every kept record, stamped with the batch time."""
    searches = parse_searches(records).rows.where(F.col(OK))
    return with_batch_time(geo_messages(locate(searches, ranges)))


def search_trending_total(spark: SparkSession, tables_dir: str, job_dir: str | None = None) -> DataFrame:
    """Running keyword totals of the search topic read as a stream."""
    records = parquet_stream(spark, table_path(tables_dir, "search_stream"))
    result = drain(trending_stream(records), job_folder(spark, "search_trending_total", job_dir), "complete")
    return result.orderBy(F.desc("count"), F.asc("keyword"))


def search_geo_enrich(spark: SparkSession, tables_dir: str, job_dir: str | None = None) -> DataFrame:
    """Stream the search topic, append province and city, archive every batch as text.

    Returns the archived messages of all batches, from a copy that keeps
    messages with line breaks whole.
    """
    records = parquet_stream(spark, table_path(tables_dir, "search_stream"))
    enriched = geo_enrich_stream(records, load_table(spark, tables_dir, "ip_ranges"))
    folder = job_folder(spark, "search_geo_enrich", job_dir)
    copies = os.path.join(folder, "copies")
    write_text, write_copy = batch_text_folders(os.path.join(folder, "messages")), batch_tables(copies)

    def archive(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            write_text(batch, batch_id)
            write_copy(batch, batch_id)

    run_available(enriched, "append", os.path.join(folder, "checkpoint"), sink=archive)
    return spark.read.schema("value string").parquet(copies).select("value")


def first_seen(located: DataFrame) -> DataFrame:
    """When each keyword was first searched, and from which province (batch or running stream)."""
    first = F.min(F.struct("event_time", "province")).alias("_first")
    return (located.where(F.col("event_time").isNotNull()).groupBy("keyword").agg(first)
            .select("keyword", F.col("_first.event_time").alias("first_time"),
                    F.col("_first.province").alias("first_province")))


def rising_keywords(hourly: DataFrame, k: int = 10) -> DataFrame:
    """Per hour, the ``k`` keywords whose ``count`` grew most over the hour before.

    Each count is added to its own hour and subtracted from the next.
    """
    def part(hour, count, rise):
        return F.struct(hour.alias("window_start"), count.alias("count"), rise.alias("rise"))

    start, count = F.col("window_start"), F.col("count")
    both = hourly.select("keyword", F.inline(F.array(
        part(start, count, count),
        part(start + F.make_interval(hours=F.lit(1)), F.lit(0).cast("bigint"), -count))))
    rises = (both.groupBy("window_start", "keyword").agg(F.sum("count").alias("count"), F.sum("rise").alias("rise"))
             .where((F.col("count") > 0) & (F.col("rise") > 0)))
    ranked = top_k_per_group(rises, ["window_start"], k, [F.desc("rise"), F.asc("keyword")])
    return ranked.select("window_start", F.col("rank").cast("int"), "keyword", "count", "rise")


def search_keyword_first_seen(spark: SparkSession, tables_dir: str, job_dir: str | None = None) -> DataFrame:
    """First time and province of every keyword of the search topic read as a stream."""
    records = parquet_stream(spark, table_path(tables_dir, "search_stream"))
    located = locate(parse_searches(records).valid, load_table(spark, tables_dir, "ip_ranges"))
    return drain(first_seen(located), job_folder(spark, "search_keyword_first_seen", job_dir), "update",
                 keys=["keyword"])


def search_rising_keywords(spark: SparkSession, tables_dir: str, job_dir: str | None = None) -> DataFrame:
    """Fastest rising keywords of every hour, written anew each trigger with the time of the batch."""
    records = parquet_stream(spark, table_path(tables_dir, "search_stream"))
    hourly = keyword_windows(parse_searches(records).valid, "ingest_ts", "1 hour", with_end=False)
    folder = job_folder(spark, "search_rising_keywords", job_dir)
    out = os.path.join(folder, "batches")
    write = batch_tables(out)

    def report(batch: DataFrame, batch_id: int) -> None:
        label = F.date_format(F.current_timestamp(), "yyyy/MM/dd HH:mm:ss")
        write(rising_keywords(batch).withColumn("batch_time", label), batch_id)

    run_available(hourly, "complete", os.path.join(folder, "checkpoint"), sink=report)
    return last_batch(spark, spark.read.parquet(out)).drop("batch_time")


# DuckDB SQL stating the result, over ``search_stream``: parsed searches (ingest_ts and message kept for reuse).
SEARCH_ROWS_SQL = r"""
WITH t AS (
  SELECT partition, "offset", ingest_ts, value,
         regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS message
  FROM search_stream WHERE value IS NOT NULL
), s AS (
  SELECT *, string_split(message, ',') AS p FROM t
), n AS (
  SELECT *, CASE WHEN list_position(list_reverse(list_transform(p, lambda x: x <> '')), true) IS NULL
                 THEN 0
                 ELSE len(p) - list_position(list_reverse(list_transform(p, lambda x: x <> '')), true) + 1
            END AS nf
  FROM s
)
SELECT partition, "offset", ingest_ts, message, p[1] AS session_id, p[2] AS ip,
       CASE WHEN regexp_full_match(p[3], '[0-9]{17}')
            THEN TRY_CAST(strptime(p[3][1:14] || '.' || p[3][15:17] || '000', '%Y%m%d%H%M%S.%f') AS TIMESTAMP)
       END AS event_time,
       p[4] AS keyword
FROM n WHERE nf = 4
"""

# DuckDB SQL stating the result: the parsed searches.
SEARCH_PARSE_SQL = f"""
WITH s AS ({SEARCH_ROWS_SQL})
SELECT partition, "offset", session_id, ip, event_time, keyword FROM s
"""

# DuckDB SQL stating the result: searches with address number, province and city.
SEARCH_LOCATED_SQL = f"""
WITH s AS ({SEARCH_ROWS_SQL}),
r AS (
  SELECT start_ip, end_ip, region FROM ip_ranges
),
pts AS (
  SELECT *, CASE WHEN regexp_full_match(ip, '[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}')
                  AND list_bool_and(list_transform(string_split(ip, '.'), lambda o: CAST(o AS BIGINT) <= 255))
            THEN (CAST(string_split(ip, '.')[1] AS BIGINT) * 16777216
                  + CAST(string_split(ip, '.')[2] AS BIGINT) * 65536
                  + CAST(string_split(ip, '.')[3] AS BIGINT) * 256
                  + CAST(string_split(ip, '.')[4] AS BIGINT)) END AS ip_number
  FROM s
),
rng AS (
  SELECT (CAST(string_split(start_ip, '.')[1] AS BIGINT) * 16777216
          + CAST(string_split(start_ip, '.')[2] AS BIGINT) * 65536
          + CAST(string_split(start_ip, '.')[3] AS BIGINT) * 256
          + CAST(string_split(start_ip, '.')[4] AS BIGINT)) AS lo,
         (CAST(string_split(end_ip, '.')[1] AS BIGINT) * 16777216
          + CAST(string_split(end_ip, '.')[2] AS BIGINT) * 65536
          + CAST(string_split(end_ip, '.')[3] AS BIGINT) * 256
          + CAST(string_split(end_ip, '.')[4] AS BIGINT)) AS hi,
         coalesce(string_split(region, '|')[3], '0') AS province,
         coalesce(string_split(region, '|')[4], '0') AS city
  FROM r
)
SELECT pts.*, coalesce(rng.province, '0') AS province, coalesce(rng.city, '0') AS city
FROM pts LEFT JOIN rng ON pts.ip_number BETWEEN rng.lo AND rng.hi
"""

# DuckDB SQL stating the result: province and city of every search's address.
SEARCH_IP_LOOKUP_SQL = f"""
WITH l AS ({SEARCH_LOCATED_SQL})
SELECT partition, "offset", ip, ip_number, province, city FROM l
"""

# DuckDB SQL stating the result: searches per province and city.
SEARCH_PROVINCE_TRAFFIC_SQL = f"""
WITH l AS ({SEARCH_LOCATED_SQL})
SELECT province, city, count(*)::BIGINT AS searches FROM l GROUP BY province, city
"""

# DuckDB SQL stating the result: five most searched keywords per province.
SEARCH_PROVINCE_TOP_KEYWORDS_SQL = f"""
WITH l AS ({SEARCH_LOCATED_SQL}),
c AS (SELECT province, keyword, count(*)::BIGINT AS count FROM l GROUP BY province, keyword),
r AS (SELECT *, row_number() OVER (PARTITION BY province ORDER BY count DESC, keyword ASC) AS rank FROM c)
SELECT province, CAST(rank AS INTEGER) AS rank, keyword, count FROM r WHERE rank <= 5
"""

# DuckDB SQL stating the result: searches per keyword in ten-minute event-time windows.
SEARCH_KEYWORD_EVENT_WINDOWS_SQL = f"""
WITH s AS ({SEARCH_ROWS_SQL})
SELECT time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start, keyword, count(*)::BIGINT AS count
FROM s WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

# DuckDB SQL stating the result: searches per keyword in 4 s arrival windows sliding every 2 s.
SEARCH_TRENDING_WINDOW_SQL = f"""
WITH s AS ({SEARCH_ROWS_SQL}),
b AS (
  SELECT keyword, time_bucket(INTERVAL 2 SECOND, ingest_ts::TIMESTAMP) AS b0 FROM s
),
w AS (
  SELECT keyword, b0 AS window_start FROM b
  UNION ALL
  SELECT keyword, b0 - INTERVAL 2 SECOND AS window_start FROM b
)
SELECT window_start, window_start + INTERVAL 4 SECOND AS window_end, keyword, count(*)::BIGINT AS count
FROM w GROUP BY 1, 3
"""

# DuckDB SQL stating the result: running total of searches per keyword, most searched first.
SEARCH_TRENDING_TOTAL_SQL = f"""
WITH s AS ({SEARCH_ROWS_SQL})
SELECT keyword, count(*)::BIGINT AS count FROM s GROUP BY keyword ORDER BY count DESC, keyword ASC
"""

# DuckDB SQL stating the result: trimmed message with province and city appended.
SEARCH_GEO_ENRICH_SQL = f"""
WITH l AS ({SEARCH_LOCATED_SQL})
SELECT message || ',' || province || ',' || city AS value FROM l
"""

# DuckDB SQL stating the result: searches per hour of event time, busiest first.
SEARCH_HOURLY_TRAFFIC_SQL = f"""
WITH s AS ({SEARCH_ROWS_SQL})
SELECT date_trunc('hour', event_time) AS hour_start, count(*)::BIGINT AS searches
FROM s WHERE event_time IS NOT NULL GROUP BY 1 ORDER BY searches DESC, hour_start ASC
"""

# DuckDB SQL stating the result: first time and province of every keyword.
SEARCH_KEYWORD_FIRST_SEEN_SQL = f"""
WITH l AS ({SEARCH_LOCATED_SQL}),
s AS ({SEARCH_ROWS_SQL}),
t AS (SELECT s.keyword, s.event_time, l.province FROM s JOIN l USING (partition, "offset")
      WHERE s.event_time IS NOT NULL)
SELECT keyword, min(event_time) AS first_time, arg_min(province, (event_time, province)) AS first_province
FROM t GROUP BY keyword
"""

# DuckDB SQL stating the result: fastest rising keywords of every hour.
SEARCH_RISING_KEYWORDS_SQL = f"""
WITH s AS ({SEARCH_ROWS_SQL}),
h AS (SELECT date_trunc('hour', ingest_ts::TIMESTAMP) AS window_start, keyword, count(*)::BIGINT AS count
      FROM s WHERE ingest_ts IS NOT NULL GROUP BY ALL),
r AS (SELECT h.*, h.count - coalesce(p.count, 0) AS rise FROM h LEFT JOIN h p
      ON p.keyword = h.keyword AND p.window_start = h.window_start - INTERVAL 1 HOUR),
k AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY rise DESC, keyword)::INT AS rank
      FROM r WHERE rise > 0)
SELECT window_start, rank, keyword, count, rise FROM k WHERE rank <= 10
"""

# DuckDB SQL stating the exact counts behind the heavy senders: searches per hour of arrival and address.
SEARCH_SENDERS_SQL = f"""
WITH s AS ({SEARCH_ROWS_SQL}),
t AS (SELECT ip, date_trunc('hour', ingest_ts) AS window_start FROM s)
SELECT window_start, ip, count(*)::BIGINT AS searches, sum(count(*)) OVER (PARTITION BY window_start)::BIGINT AS total
FROM t GROUP BY window_start, ip
"""

# DuckDB SQL stating the result: the parsed searches with province and city.
SEARCH_LOOKUP_STORE_SQL = f"""
WITH l AS ({SEARCH_LOCATED_SQL}), s AS ({SEARCH_ROWS_SQL})
SELECT s.partition, s."offset", s.session_id, s.ip, s.event_time, s.keyword, l.province, l.city
FROM s JOIN l ON s.partition = l.partition AND s."offset" = l."offset"
"""
