"""Replaying a stored feed, one delivery per micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.session import settings

PART = "_delivery"
SLOT = "_slot"
#: Rows of a delivery that go to one file, and that one task of the stream job takes.
FILE_ROWS = 200_000

#: Without these a watermark that moves starts a batch without data, which doubles the batches of a replay.
#: Such a batch would drop rows by the newer watermark if only the first were off.
DATA_BATCHES_ONLY = {"spark.sql.streaming.noDataMicroBatches.enabled": "false",
                     "spark.sql.streaming.statefulOperator.allowMultiple": "false"}


def _store(rows: DataFrame, number: str, folder: str, file_rows: int) -> None:
    """Write the rows of each ``number`` to a folder of its own, all in equally many files.

    Files that would be missing get a row of nulls.
    """
    numbered = rows.where(rows[number].isNotNull())
    most = numbered.groupBy(number).count().agg(F.max("count")).first()[0] or 1
    slots = -(-most // file_rows)
    dealt = numbered.withColumns({PART: F.col(number), SLOT: F.pmod(F.xxhash64(*rows.columns), F.lit(slots))})
    if slots > 1:
        every = numbered.select(F.col(number).alias(PART)).distinct().withColumn(
            SLOT, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slots - 1).cast("long"))))
        dealt = dealt.unionByName(every, allowMissingColumns=True)
    dealt.repartition(PART, SLOT).write.mode("overwrite").option("maxRecordsPerFile", 0) \
        .partitionBy(PART, SLOT).parquet(folder)


def replay_deliveries(rows: DataFrame, number: str, folder: str, run: Callable[[DataFrame], None],
                      file_rows: int = FILE_ROWS) -> None:
    """Run a stream job over ``rows``, those of each ``number`` as one micro-batch, in ascending order.

    ``run`` gets the feed as a streaming DataFrame and processes all that is
    available.  A stream takes files by their age, so all deliveries are stored
    at once and dated in their order, and each trigger takes the files of one.
    The file system must keep such dates, as HDFS and local disks do.  With the
    same ``folder`` and the job's own checkpoint, a replay that stopped goes on
    at the next delivery.  Rows without a number are never delivered.
    """
    spark = rows.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path
    waiting = f"{folder}/waiting"
    files = path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    done = path(f"{waiting}/_SUCCESS")
    if not files.exists(done):
        _store(rows, number, waiting, file_rows)
    stored = [f.getPath() for f in files.globStatus(path(f"{waiting}/{PART}=*/{SLOT}=*/part-*"))]
    deliveries: dict[int, list] = {}
    for file in stored:
        deliveries.setdefault(int(file.getParent().getParent().getName().split("=")[1]), []).append(file)
    if not deliveries:
        return
    first = files.getFileStatus(done).getModificationTime()
    for place, delivery in enumerate(sorted(deliveries)):
        for file in deliveries[delivery]:
            files.setTimes(file, first + place, -1)
    if files.getFileStatus(deliveries[max(deliveries)][0]).getModificationTime() != first + len(deliveries) - 1:
        raise ValueError(f"the file system of {folder} does not keep the dates given to files")
    slots = len(stored) // len(deliveries)
    with settings(spark, DATA_BATCHES_ONLY | {"spark.sql.shuffle.partitions": str(slots), "spark.sql.adaptive.enabled": "false"}):
        feed = spark.readStream.schema(rows.schema).option("recursiveFileLookup", True) \
            .option("maxFilesPerTrigger", slots).parquet(waiting)
        run(feed.where(feed[number].isNotNull()))
