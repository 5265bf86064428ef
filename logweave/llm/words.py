"""Words of text columns as arrays, for operators that work on Arrow batches.

A word is a run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return.  The separators are single bytes in
UTF-8, so words are found and hashed on the raw bytes of a whole batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from logweave.session import run_folder

SEPARATOR = np.zeros(256, dtype=bool)
SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

#: Every ASCII character that is neither a letter nor a digit.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

SLICE_BYTES = 2 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all others."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with about ``limit`` bytes of text.

    A longer single text makes a slice of its own.  This bounds the memory of
    what follows, however many long texts share a batch.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


class Words:
    """The words of a column of texts.

    ``raw`` holds all bytes; word ``i`` is ``raw[starts[i]:ends[i]]``; text
    ``d`` has the words ``first[d]`` to ``first[d + 1]`` and the bytes
    ``offsets[d]`` to ``offsets[d + 1]``.  A null text has no words.
    """

    def __init__(self, texts: pa.Array, lower: bool = False, separator: np.ndarray = SEPARATOR):
        texts = pc.fill_null(texts.cast(pa.string()), "")
        _, offsets, data = texts.buffers()
        spots = np.frombuffer(offsets, dtype=np.int32)[texts.offset:texts.offset + len(texts) + 1]
        raw = np.frombuffer(data, dtype=np.uint8)[spots[0]:spots[-1]] if data else np.zeros(0, np.uint8)
        self.raw = LOWER[raw] if lower else raw
        self.offsets = spots.astype(np.int64) - spots[0]
        inside = ~separator[self.raw]
        edge = np.zeros(len(raw) + 1, dtype=bool)
        edge[self.offsets] = True
        before = np.concatenate(([False], inside[:-1])) if len(raw) else inside
        after = np.concatenate((inside[1:], [False])) if len(raw) else inside
        self.starts = np.flatnonzero(inside & (~before | edge[:-1]))
        self.ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        self.first = np.searchsorted(self.starts, self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self, base: np.uint64 = BASE, longest: int | None = None) -> np.ndarray:
        """A 64-bit hash of every word's bytes, or of its first ``longest``."""
        if not len(self.starts):
            return np.zeros(0, dtype=np.uint64)
        lengths = self.ends - self.starts
        if longest:
            lengths = np.minimum(lengths, longest)
        heads = np.cumsum(lengths) - lengths
        place = np.arange(int(lengths.sum())) - np.repeat(heads, lengths)
        powers = np.cumprod(np.full(int(lengths.max()), base, dtype=np.uint64))
        values = (self.raw[place + np.repeat(self.starts, lengths)].astype(np.uint64) + np.uint64(1)) * powers[place]
        return mix(np.add.reduceat(values, heads))


def runs(hashes: np.ndarray, size: int, base: np.uint64 = BASE) -> np.ndarray:
    """A hash of every ``size`` consecutive words, one for each start.

    Runs may straddle two texts; callers drop those.  Empty if there are
    fewer words.
    """
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        total = total * base + hashes[i:i + count]
    return mix(total)


def with_text_columns(docs: DataFrame, start: Callable[[], Callable[[pa.RecordBatch], list]],
                      fields: list[StructField], drop: tuple[str, ...] = (), measured: str = "text") -> DataFrame:
    """``docs`` with columns that a Python function derives from its texts.

    ``start`` is called once in each task and returns the function, which
    gets slices of rows and gives the values of ``fields``.  Columns of the
    same names and those in ``drop`` are left out; all others pass through.
    Slices are measured by the column ``measured``.
    """
    new = {f.name for f in fields}
    kept = [f for f in docs.schema.fields if f.name not in new and f.name not in drop]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        derive = start()
        for batch in slices(batches, measured):
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), *map(pa.array, derive(batch))],
                                             names=[*names, *(f.name for f in fields)])

    return docs.mapInArrow(run, StructType([*kept, *fields]))


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder of the shared checkpoint area and read again.

    Later steps neither repeat its work nor depend on the executors that did
    it, and the planner knows its size.
    """
    spark: SparkSession = df.sparkSession
    path = run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
