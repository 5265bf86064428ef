"""Stream sinks.  Every writer is idempotent per micro-batch: a batch that
is run again after a failure rewrites its own output instead of adding to
it, so results stay exact under replays."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from logweave.session import make_folder
from logweave.sources import jdbc

BatchFn = Callable[[DataFrame, int], None]
BATCH_TIME = "batch_time"
BATCH_ID = "_batch"


def with_batch_time(sdf: DataFrame) -> DataFrame:
    """Stamp rows with their micro-batch time as epoch millis (``batch_time``).

    Inside a stream ``current_timestamp()`` is the batch's planned time,
    which the offset log keeps, so a re-run batch gets the same stamp.
    """
    return sdf.withColumn(BATCH_TIME, F.unix_millis(F.current_timestamp()))


def batch_text_folders(base: str, column: str = "value") -> BatchFn:
    """Write each non-empty batch as one text folder ``<base>/batch_time=<millis>``.

    Rows must carry ``batch_time`` (see ``with_batch_time``).  Only the
    folders of the batch's own time are replaced, so a replay rewrites its
    folder and never adds one; an empty batch writes nothing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.select(column, BATCH_TIME).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_TIME).text(base))
    return write


def batch_tables(base: str, fmt: str = "parquet") -> BatchFn:
    """Write each batch's rows to ``<base>/_batch=<id>``, replacing that folder on replay."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(f"{base}/{BATCH_ID}={batch_id}")
    return write


def read_batch_tables(spark: SparkSession, base: str, schema: StructType) -> DataFrame:
    """What ``batch_tables`` wrote, with its batch number; no rows if no batch came."""
    make_folder(spark, base)
    return spark.read.schema(StructType([*schema.fields, StructField(BATCH_ID, LongType())])).parquet(base)


def jdbc_upsert_batches(url: str, table: str, keys: Sequence[str],
                        properties: dict[str, str] | None = None) -> BatchFn:
    """Insert or replace each batch's changed rows (absolute values) by ``keys``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        jdbc.upsert_jdbc(batch, url, table, keys, properties)
    return write


def jdbc_append_batches(url: str, table: str, properties: dict[str, str] | None = None) -> BatchFn:
    """Append each batch's rows once; a batch that is run again adds nothing.  One stream per table."""
    def write(batch: DataFrame, batch_id: int) -> None:
        jdbc.append_batch_jdbc(batch, url, table, batch_id, properties)
    return write


def jdbc_book_batches(url: str, ledger: str, totals: str, groups: Sequence[str], count: str, sums: dict[str, str],
                      properties: dict[str, str] | None = None) -> BatchFn:
    """Add each batch's new rows to a ledger and its totals; rows that come again are not counted again."""
    def write(batch: DataFrame, batch_id: int) -> None:
        jdbc.book_jdbc(batch, url, ledger, totals, groups, count, sums, properties)
    return write


def jdbc_snapshot_batches(url: str, table: str,
                          properties: dict[str, str] | None = None) -> BatchFn:
    """Replace the table with each batch's full result (complete mode)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        jdbc.replace_jdbc(batch, url, table, properties)
    return write


def to_kafka(sdf: DataFrame, servers: str, topic: str, checkpoint: str) -> DataStreamWriter:
    """Publish ``value`` without a key; at-least-once, resumed from ``checkpoint``."""
    return (sdf.select(F.col("value").cast("string")).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("topic", topic)
            .option("checkpointLocation", checkpoint))


def to_console(sdf: DataFrame, rows: int = 20, truncate: bool = False) -> DataStreamWriter:
    """Print each batch; for watching a job by hand."""
    return sdf.writeStream.format("console").option("numRows", rows).option("truncate", truncate)
