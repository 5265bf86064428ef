"""Stream sources: broker topics, sockets, watched folders and archived topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def kafka_lines(spark: SparkSession, servers: str, topic: str, max_offsets: int | None = None,
                starting: str = "latest") -> DataFrame:
    """A topic as ``partition, offset, ingest_ts, value`` (value as text).

    Subscribes from the latest offset unless ``starting`` says otherwise;
    ``max_offsets`` caps the records taken per trigger.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting))
    if max_offsets:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets)
    return reader.load().select(F.col("partition"), F.col("offset"),
                                F.col("timestamp").alias("ingest_ts"),
                                F.col("value").cast("string").alias("value"))


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines from a TCP socket (``value``); not replayable after a failure."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def watch_csv(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",",
              max_files_per_trigger: int | None = None) -> DataFrame:
    """New CSV files of a folder as they arrive, under a declared schema."""
    reader = spark.readStream.schema(schema).option("sep", sep)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(path)


def watch_text(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of new text files of a folder as they arrive (``value``)."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path)


FILES_PER_TRIGGER = 500


def parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int = FILES_PER_TRIGGER,
                   schema: StructType | None = None) -> DataFrame:
    """Parquet files of a folder, or one Parquet file, read as a stream.

    Archived topics and line tables are replayed this way, oldest files
    first, as a batch read of the same path would find them.  The schema is
    read from the files unless given.  A trigger takes so many files at most,
    so a job that stops repeats little.
    """
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    # Streams take a single file only from a pattern; this one matches just the path.
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")
