"""Folders to which many runs append Parquet files, with merged copies for fast reading.

``merge`` writes what the folder holds into few files, arranged as the caller
wants, beside the appended ones in ``_merged``; the copy takes effect by one rename.
``read`` reads the newest copy and the files appended since.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logweave.session import settings

#: Spark's default form of timestamps has no statistics, so filters on them would skip nothing.
WITH_STATISTICS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def _listed(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder, without those that Spark's readers pass over."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []
    return sorted(n for n in names if not n.startswith(("_", ".")))


def _parts(spark: SparkSession, path: str) -> tuple[str | None, list[str], list[str]]:
    """The newest merged copy, the appended files that it holds, and those that it lacks."""
    # Files are listed before copies, so none falls between the two while a copy takes effect.
    appended = _listed(spark, path)
    copies = _listed(spark, f"{path}/_merged")
    if not copies:
        return None, [], appended
    newest = f"{path}/_merged/{copies[-1]}"
    held = {row["value"] for row in spark.read.text(f"{newest}/files").collect()}
    return newest, [f for f in appended if f in held], [f for f in appended if f not in held]


def append(rows: DataFrame, path: str) -> None:
    """Add rows to a folder, as files whose statistics let filters skip them."""
    with settings(rows.sparkSession, WITH_STATISTICS):
        rows.write.mode("append").parquet(path)


def loose_files(spark: SparkSession, path: str) -> int:
    """How many files were appended since the last merge."""
    return len(_parts(spark, path)[2])


def read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows of a folder, from its newest merged copy and the files appended since."""
    newest, _, since = _parts(spark, path)
    paths = [f"{path}/{name}" for name in since] + ([f"{newest}/rows"] if newest else [])
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def merge(spark: SparkSession, path: str, schema: str, arrange: Callable[[DataFrame], DataFrame]) -> None:
    """Write the rows of a folder anew, as ``arrange`` gives them, if any were appended since the last time.

    Readers see the folder before or after, and rows appended meanwhile stay
    beside the merged ones.  Run one merge of a folder at a time.  The merged files
    stay where they are for readers that still use them; ``merged_files`` lists them.
    """
    newest, held, since = _parts(spark, path)
    if not since:
        return
    rows = spark.read.schema(schema).parquet(*[f"{path}/{f}" for f in since], *([f"{newest}/rows"] if newest else []))
    name = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    draft, final = f"{path}/_merging/{name}", f"{path}/_merged/{name}"
    append(arrange(rows), f"{draft}/rows")
    spark.createDataFrame([(f,) for f in held + since], "value string").coalesce(1).write.text(f"{draft}/files")
    location = spark._jvm.org.apache.hadoop.fs.Path
    files = location(path).getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(location(f"{path}/_merged"))
    if not files.rename(location(draft), location(final)):
        raise OSError(f"cannot move {draft} to {final}")


def merged_files(spark: SparkSession, path: str) -> list[str]:
    """Files and older copies that ``read`` no longer needs; remove them once no reader uses them."""
    newest, held, _ = _parts(spark, path)
    copies = [f"{path}/_merged/{c}" for c in _listed(spark, f"{path}/_merged")]
    return [f"{path}/{f}" for f in held] + [c for c in copies if c != newest]
