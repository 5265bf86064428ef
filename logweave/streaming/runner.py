"""Starting stream jobs and draining them into a final result.

``start`` wires a streaming DataFrame to a sink with a checkpoint, a name
and a trigger.  ``drain`` runs a job over everything currently available
(``availableNow``) and returns the final result as a batch DataFrame read
from the per-batch output, so a job over an archived topic is reproducible
and restartable from its checkpoint.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from logweave.streaming.sinks import BATCH_ID, BatchFn, batch_tables, read_batch_tables


def start(sdf: DataFrame, mode: str, checkpoint: str, sink: BatchFn | None = None,
          writer: DataStreamWriter | None = None, name: str | None = None,
          processing_time: str | None = None, available_now: bool = False,
          continuous: str | None = None) -> StreamingQuery:
    """Start a stream job resuming from ``checkpoint``.

    ``mode`` is ``append`` (new rows), ``update`` (changed rows) or
    ``complete`` (the full result).  Give a per-batch function ``sink`` or
    a prepared ``writer``.  The trigger is timed (``processing_time``),
    one drain of what is available (``available_now``), continuous with the
    given checkpoint interval, or as fast as possible.
    """
    w = writer if writer is not None else sdf.writeStream
    w = w.outputMode(mode).option("checkpointLocation", checkpoint)
    if sink is not None:
        w = w.foreachBatch(sink)
    if name:
        w = w.queryName(name)
    if continuous:
        w = w.trigger(continuous=continuous)
    elif available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def run_available(sdf: DataFrame, mode: str, checkpoint: str, sink: BatchFn | None = None,
                  writer: DataStreamWriter | None = None, name: str | None = None) -> None:
    """Process all input available now, then stop; raises if the job failed."""
    query = start(sdf, mode, checkpoint, sink=sink, writer=writer, name=name, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def latest_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For update-mode output: each key's row from the last batch that emitted it."""
    values = [c for c in rows.columns if c not in keys and c != BATCH_ID]
    newest = F.max_by(F.struct(*values), F.col(BATCH_ID)).alias("_v")
    return rows.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def last_batch(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """For complete-mode output: the full result written by the last batch."""
    newest = rows.agg(F.max(BATCH_ID)).first()[0]
    return rows.where(F.col(BATCH_ID) == newest).drop(BATCH_ID)


def drain(sdf: DataFrame, folder: str, mode: str, keys: Sequence[str] = ()) -> DataFrame:
    """Run ``sdf`` over all available input and return its final result.

    ``append``: every emitted row; ``update``: the last row per key;
    ``complete``: the last full result.  Output and checkpoint live under
    ``folder``.
    """
    spark = sdf.sparkSession
    out = os.path.join(folder, "batches")
    run_available(sdf, mode, os.path.join(folder, "checkpoint"), sink=batch_tables(out))
    rows = read_batch_tables(spark, out, sdf.schema)
    if mode == "complete":
        return last_batch(spark, rows)
    if mode == "update":
        return latest_per_key(rows, keys)
    return rows.drop(BATCH_ID)
