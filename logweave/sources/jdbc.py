"""JDBC tables: parallel reads, batched writes, atomic appends, upserts and replacements.

Executors move rows into a staging table of their own; a retried task may
write its rows there twice, so staged rows are counted before they are used.
The driver's connection then changes the target in one transaction, run
once, so a failed job never leaves half a batch in it:

* append: ``INSERT ... SELECT`` from the staging table;
* upsert: rows (absolute values, unique per key) replace those of the same
  key, so running it again changes nothing;
* replace: the old rows go and the new ones come in together;
* book: rows that a ledger lacks join it, and the totals drawn from it are renewed.

A keyed table has a column ``row_key``, the SHA-256 of its key columns, as
primary key, so keys may be texts of any length.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from logweave.operators.reuse import cached

URL_CONF = "spark.logweave.jdbc.url"
LOCAL_URL = "jdbc:derby:memory:logweave;create=true"
ROW_KEY = "row_key"
GROUP_KEY = "group_key"
BATCH = "batch_id"
ENTRY_KEY = "_entry_key"


def database_url(spark: SparkSession) -> str:
    """The database the jobs publish to, from ``spark.logweave.jdbc.url``.

    Without the setting, an in-process embedded database is used; it lives
    inside the Spark JVM and suits local sessions only.
    """
    return spark.conf.get(URL_CONF, None) or LOCAL_URL


def read_jdbc(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
              properties: dict[str, str] | None = None, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """A table, or a query evaluated by the database (for example a join).

    Give ``partition_column`` with bounds and ``num_partitions`` to read a
    large table with several parallel range queries instead of one.
    """
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if query is not None:
        reader = reader.option("query", query)
    else:
        reader = reader.option("dbtable", table)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "errorifexists",
               properties: dict[str, str] | None = None, batch_size: int = 1000,
               num_partitions: int | None = None) -> None:
    """Write with one connection per partition and batched inserts.

    ``mode`` is ``errorifexists`` (create), ``overwrite`` (replace) or
    ``append``.  ``num_partitions`` caps concurrent connections.
    """
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table) \
        .option("batchsize", batch_size)
    if num_partitions:
        writer = writer.option("numPartitions", num_partitions)
    if mode == "overwrite":
        writer = writer.option("truncate", "true")
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode(mode).save()


@contextmanager
def _connection(spark: SparkSession, url: str, properties: dict[str, str] | None) -> Iterator:
    """A connection of the driver; what ran on it is committed at the end, or undone on an error."""
    jvm, settings = spark._jvm, dict(properties or {})
    if "driver" in settings:
        jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(settings["driver"])
    login = jvm.java.util.Properties()
    for k, v in settings.items():
        login.setProperty(k, v)
    connection = jvm.java.sql.DriverManager.getConnection(url, login)
    try:
        connection.setAutoCommit(False)
        yield connection
        connection.commit()
    except BaseException:
        connection.rollback()
        raise
    finally:
        connection.close()


def run_statements(spark: SparkSession, url: str, statements: Sequence[str],
                   properties: dict[str, str] | None = None) -> None:
    """Execute SQL statements on the database once, as a single transaction."""
    with _connection(spark, url, properties) as connection:
        for sql in statements:
            statement = connection.createStatement()
            statement.execute(sql)
            statement.close()


def _is_mysql(url: str) -> bool:
    return url.startswith(("jdbc:mysql:", "jdbc:mariadb:"))


def _quoted(url: str, names: Sequence[str]) -> list[str]:
    mark = "`" if _is_mysql(url) else '"'
    return [f"{mark}{n}{mark}" for n in names]


def upsert_statement(url: str, table: str, stage: str, columns: Sequence[str]) -> str:
    """SQL that inserts or replaces the staged rows by ``row_key``, in the dialect of the database."""
    names = _quoted(url, columns)
    key, listed = _quoted(url, [ROW_KEY])[0], ", ".join(names)
    values = [n for n in names if n != key]
    if _is_mysql(url):
        update = ", ".join(f"{n} = VALUES({n})" for n in values)
        return f"INSERT INTO {table} ({listed}) SELECT {listed} FROM {stage} ON DUPLICATE KEY UPDATE {update}"
    update = ", ".join(f"{n} = s.{n}" for n in values)
    return (f"MERGE INTO {table} t USING {stage} s ON t.{key} = s.{key} WHEN MATCHED THEN UPDATE SET {update} "
            f"WHEN NOT MATCHED THEN INSERT ({listed}) VALUES ({', '.join(f's.{n}' for n in names)})")


def _with_row_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    text = F.to_json(F.struct(*keys), {"ignoreNullFields": "false"})
    return df.withColumn(ROW_KEY, F.coalesce(F.sha2(text, 256), F.lit("")))


def _short_text(columns: Sequence[str]) -> dict[str, str]:
    """Let the database compare these text columns, which hold at most 64 characters."""
    return {"createTableColumnTypes": ", ".join(f"{c} VARCHAR(64)" for c in columns)} if columns else {}


def _ensure_table(df: DataFrame, url: str, table: str, properties: dict[str, str], key: str | None = None) -> bool:
    """Create ``table`` for the rows of ``df`` unless it exists, with ``key`` as its primary key; true if created."""
    spark = df.sparkSession
    with _connection(spark, url, {k: v for k, v in properties.items() if k != "createTableColumnTypes"}) as c:
        schema, name = table.rpartition(".")[::2]
        exists = any(c.getMetaData().getTables(c.getCatalog(), schema or None, n, None).next()
                     for n in {name, name.upper(), name.lower()})
    if not exists:
        write_jdbc(df.limit(0), url, table, properties=properties)
        if key:
            run_statements(spark, url, [f"ALTER TABLE {table} ADD PRIMARY KEY ({_quoted(url, [key])[0]})"],
                           {k: v for k, v in properties.items() if k != "createTableColumnTypes"})
    return not exists


@contextmanager
def _staged(df: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int,
            attempts: int = 3) -> Iterator[str]:
    """A staging table holding each row of ``df`` exactly once, dropped afterwards."""
    spark, stage = df.sparkSession, f"{table}_stage_{uuid.uuid4().hex[:12]}"
    login = {k: v for k, v in properties.items() if k != "createTableColumnTypes"}
    with cached(df):
        expected = df.count()
        try:
            for _ in range(attempts):
                write_jdbc(df, url, stage, mode="overwrite", properties=properties, batch_size=batch_size)
                held = read_jdbc(spark, url, query=f"SELECT COUNT(*) AS n FROM {stage}", properties=login).first()[0]
                if held == expected:
                    break
            else:
                raise RuntimeError(f"{stage} holds {held} rows instead of {expected}")
            yield stage
        finally:
            run_statements(spark, url, [f"DROP TABLE {stage}"], login)


def _insert(url: str, table: str, stage: str, columns: Sequence[str]) -> str:
    listed = ", ".join(_quoted(url, columns))
    return f"INSERT INTO {table} ({listed}) SELECT {listed} FROM {stage}"


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 1000, keys: Sequence[str] = ()) -> None:
    """Append all rows of ``df`` to ``table`` atomically: all rows or none.

    ``keys`` are text columns of at most 64 characters that are later filtered on.
    """
    typed = _short_text(keys) | (properties or {})
    _ensure_table(df, url, table, typed)
    with _staged(df, url, table, typed, batch_size) as stage:
        run_statements(df.sparkSession, url, [_insert(url, table, stage, df.columns)], properties)


def append_batch_jdbc(df: DataFrame, url: str, table: str, batch_id: int, properties: dict[str, str] | None = None,
                      batch_size: int = 1000) -> None:
    """Append the rows of a stream's batch, unless ``table`` holds that batch already.

    The numbers of the batches are kept in ``<table>_batches`` and change in the same transaction.
    """
    spark, batches = df.sparkSession, f"{table}_batches"
    number = _quoted(url, [BATCH])[0]
    _ensure_table(spark.createDataFrame([], StructType([StructField(BATCH, LongType(), False)])), url, batches,
                  properties or {}, BATCH)
    done = f"SELECT {number} FROM {batches} WHERE {number} = {int(batch_id)}"
    if read_jdbc(spark, url, query=done, properties=properties).first():
        return
    _ensure_table(df, url, table, properties or {})
    with _staged(df, url, table, properties or {}, batch_size) as stage:
        run_statements(spark, url, [f"INSERT INTO {batches} ({number}) VALUES ({int(batch_id)})",
                                    _insert(url, table, stage, df.columns)], properties)


def upsert_jdbc(df: DataFrame, url: str, table: str, keys: Sequence[str],
                properties: dict[str, str] | None = None, batch_size: int = 1000) -> None:
    """Insert or replace rows of ``table`` by ``keys`` in one transaction.

    ``df`` must hold at most one row per key and absolute values, never
    increments, so repeating the call leaves the table unchanged.
    """
    keyed, typed = _with_row_key(df, keys), _short_text([ROW_KEY]) | (properties or {})
    _ensure_table(keyed, url, table, typed, ROW_KEY)
    with _staged(keyed, url, table, typed, batch_size) as stage:
        run_statements(df.sparkSession, url, [upsert_statement(url, table, stage, keyed.columns)], properties)


def replace_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                 batch_size: int = 1000) -> None:
    """Replace the contents of ``table`` with ``df`` in one transaction (created when missing)."""
    _ensure_table(df, url, table, properties or {})
    with _staged(df, url, table, properties or {}, batch_size) as stage:
        run_statements(df.sparkSession, url, [f"DELETE FROM {table}", _insert(url, table, stage, df.columns)],
                       properties)


def _create_index(spark: SparkSession, url: str, table: str, column: str, properties: dict[str, str] | None) -> None:
    name = f"{table.rpartition('.')[2]}_{column}"
    run_statements(spark, url, [f"CREATE INDEX {name} ON {table} ({_quoted(url, [column])[0]})"], properties)


def book_jdbc(df: DataFrame, url: str, ledger: str, totals: str, groups: Sequence[str], count: str,
              sums: dict[str, str], properties: dict[str, str] | None = None, batch_size: int = 1000) -> None:
    """Add the rows of ``df`` that ``ledger`` lacks, and bring ``totals`` up to date, in one transaction.

    Rows equal in all columns are one entry, so adding rows again changes
    nothing, whenever they come.  ``totals`` has one row per ``groups`` with the
    entries as ``count`` and, for each ``total: column`` of ``sums``, their sum.
    The groups that ``df`` touches are added up anew from the ledger.  Read both tables
    with ``read_keyed``.
    """
    spark, entries = df.sparkSession, _with_row_key(df.distinct(), df.columns)
    entries = _with_row_key(entries.withColumnRenamed(ROW_KEY, ENTRY_KEY), groups).withColumnRenamed(ROW_KEY, GROUP_KEY)
    entries = entries.withColumnRenamed(ENTRY_KEY, ROW_KEY)
    # The totals start from one staged row for each group, whose numbers come from the ledger.
    touched = entries.select(F.col(GROUP_KEY).alias(ROW_KEY), *groups).distinct()
    shape = touched.select("*", *[F.lit(0).cast("bigint").alias(c) for c in (count, *sums)])
    typed, totals_typed = (_short_text(keys) | (properties or {}) for keys in ([ROW_KEY, GROUP_KEY], [ROW_KEY]))
    if _ensure_table(entries, url, ledger, typed, ROW_KEY):
        _create_index(spark, url, ledger, GROUP_KEY, properties)
    _ensure_table(shape, url, totals, totals_typed, ROW_KEY)
    key, group = _quoted(url, [ROW_KEY, GROUP_KEY])
    columns = ", ".join(_quoted(url, entries.columns))
    listed = ", ".join(_quoted(url, shape.columns))
    names = ", ".join(f"k.{n}" for n in _quoted(url, touched.columns))
    numbers = ", ".join(f"g.{n}" for n in _quoted(url, [count, *sums]))
    added = ", ".join(f"SUM(l.{c}) AS {t}" for t, c in zip(_quoted(url, list(sums)), _quoted(url, list(sums.values()))))
    with _staged(entries, url, ledger, typed, batch_size) as new, \
            _staged(touched, url, totals, totals_typed, batch_size) as keys:
        _create_index(spark, url, keys, ROW_KEY, properties)
        run_statements(spark, url, [
            f"INSERT INTO {ledger} ({columns}) SELECT {columns} FROM {new} s "
            f"WHERE NOT EXISTS (SELECT 1 FROM {ledger} l WHERE l.{key} = s.{key})",
            f"DELETE FROM {totals} WHERE {key} IN (SELECT {key} FROM {keys})",
            f"INSERT INTO {totals} ({listed}) SELECT {names}, {numbers} FROM {keys} k JOIN "
            f"(SELECT l.{group}, COUNT(*) AS {_quoted(url, [count])[0]}, {added} FROM {ledger} l "
            f"JOIN {keys} t ON l.{group} = t.{key} GROUP BY l.{group}) g ON g.{group} = k.{key}",
        ], properties)


def read_keyed(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """The rows of a table that ``upsert_jdbc`` keeps, read in parallel by ranges of their keys."""
    key, digits = _quoted(url, [ROW_KEY])[0], "0123456789abcdef"
    ranges = [f"{key} < '1'"] + [f"{key} >= '{a}' AND {key} < '{b}'" for a, b in zip(digits[1:], digits[2:] + "g")]
    return spark.read.jdbc(url, table, predicates=ranges, properties=properties or {}).drop(ROW_KEY)


def table_of_job(name: str, folder: str) -> str:
    """A table name of the job's own; runs that go on in the same folder share it."""
    return f"{name}_{hashlib.sha256(folder.encode()).hexdigest()[:10]}"
