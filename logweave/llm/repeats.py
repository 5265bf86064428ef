"""Removing passages that repeat from earlier documents.

A passage is a window of consecutive words.  Each window is routed by its
minimiser, the smallest hash among its short runs of words, so equal windows
meet wherever they stand.  Neighbouring windows mostly share their minimiser
and travel together as one string.  In its bucket the windows are sorted,
which finds each one's first document exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from logweave.llm.words import BASE, Words, runs, slices, stored, with_text_columns
from logweave.session import table_path

WINDOW = 50
SEED = 8
OTHER_BASE = np.uint64(0xD6E8FEB86659FD93)
NUMBERS = "doc_id long, start long, windows long"


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def passages(words: Words, window: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share text and minimiser: text, first word, windows, minimiser."""
    if len(words) < window:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.int64),)
    lowest = sliding_min(runs(words.hashes(), seed), window - seed + 1)
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    at = np.flatnonzero(text[:len(lowest)] == text[window - 1:])
    if not len(at):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.int64),)
    key = lowest[at]
    new = np.concatenate(([True], (key[1:] != key[:-1]) | (text[at[1:]] != text[at[:-1]])))
    head = np.flatnonzero(new)
    return text[at[head]], at[head], np.diff(np.append(head, len(at))), key[head].view(np.int64)


def _minimisers(docs: DataFrame, window: int, seed: int) -> DataFrame:
    """One row for each run of windows: its bucket and document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text, _, _, bucket = passages(Words(batch.column("text")), window, seed)
            yield pa.RecordBatch.from_arrays([pa.array(bucket), batch.column("doc_id").take(pa.array(text))],
                                             names=["bucket", "doc_id"])

    return docs.select("doc_id", "text").mapInArrow(run, "bucket long, doc_id long")


def _strings(docs: DataFrame, window: int, seed: int) -> DataFrame:
    """The runs of windows in shared buckets, which ``buckets`` lists, each as one string."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(batch.column("text"))
            text, first, count, bucket = passages(words, window, seed)
            at = np.flatnonzero(np.isin(bucket, batch.column("buckets").flatten().to_numpy()))
            raw = words.raw.tobytes()
            begin, end = words.starts[first[at]], words.ends[first[at] + count[at] + window - 2]
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket[at]), batch.column("doc_id").take(pa.array(text[at])),
                 pa.array(first[at] - words.first[text[at]]),
                 pa.array([raw[a:b] for a, b in zip(begin.tolist(), end.tolist())], pa.binary())],
                names=["bucket", "doc_id", "start", "string"])

    return docs.mapInArrow(run, "bucket long, doc_id long, start long, string binary")


def _later_windows(strings: DataFrame, window: int) -> DataFrame:
    """The windows that an earlier document has, as runs of start and length.

    Rows come sorted by bucket and document, so a window's first row is its
    first document.  Of a bucket that goes on in the next batch only the
    distinct windows are kept in memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
        last = None
        for batch in slices(batches, "string"):
            words = Words(pa.array(batch.column("string").to_pylist(), pa.binary()).cast(pa.string()))
            hashes = words.hashes()
            sizes = np.diff(words.first) - window + 1
            row = np.repeat(np.arange(batch.num_rows), sizes)
            at = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            place = at + words.first[row]
            one, two = runs(hashes, window)[place], runs(hashes, window, OTHER_BASE)[place]
            doc, bucket = batch.column("doc_id").to_numpy(), batch.column("bucket").to_numpy()
            if last != bucket[0]:
                held = tuple(x[:0] for x in held)
            every, check = np.concatenate((held[0], one)), np.concatenate((held[1], two))
            owner = np.concatenate((held[2], doc[row]))
            _, head, group = np.unique(every, return_index=True, return_inverse=True)
            head = head[group]
            gone = ((owner[head] < owner) & (check[head] == check))[len(held[0]):]
            last = bucket[-1]
            going_on = np.concatenate((np.full(len(held[0]), bucket[0]), bucket[row])) == last
            keep = np.flatnonzero(going_on & (head == np.arange(len(every))))
            held = every[keep], check[keep], owner[keep]
            hit = np.flatnonzero(gone)
            if len(hit):
                new = np.flatnonzero(np.concatenate(([True], (hit[1:] != hit[:-1] + 1) | (row[hit[1:]] != row[hit[:-1]]))))
                lead = hit[new]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc[row[lead]]), pa.array(batch.column("start").to_numpy()[row[lead]] + at[lead]),
                     pa.array(np.diff(np.append(new, len(hit))))], names=["doc_id", "start", "windows"])

    return strings.repartition("bucket").sortWithinPartitions("bucket", "doc_id").mapInArrow(run, NUMBERS)


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, seed: int = SEED) -> DataFrame:
    """``docs`` without the words of windows that a smaller ``doc_id`` also has.

    Windows are judged on the texts as given, and a window repeated only
    within its own document stays.  A removed word goes with the white space
    after it; a text that loses nothing is unchanged, and a null text stays
    null.  ``n_words`` and ``n_removed`` count the words before and those
    removed.  Texts shorter than a window lose nothing.  Of rows with one
    ``doc_id`` none counts as earlier, and all lose what any of them loses.
    """
    texts = docs.select("doc_id", "text")
    used = stored(_minimisers(texts, window, seed), "passage-buckets")
    shared = used.groupBy("bucket").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")) \
        .where("low < high").select("bucket")
    wanted = used.join(shared, "bucket").groupBy("doc_id").agg(F.collect_set("bucket").alias("buckets"))
    later = _later_windows(_strings(texts.join(wanted, "doc_id"), window, seed), window)
    gone = later.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("_gone"))

    def start():
        def cut(batch: pa.RecordBatch) -> list:
            words = Words(batch.column("text"))
            counts = np.diff(words.first)
            texts = batch.column("text").to_pylist()
            removed = np.zeros(batch.num_rows, np.int64)
            for i, spans in enumerate(batch.column("_gone").to_pylist()):
                if not spans:
                    continue
                gone = np.zeros(counts[i], bool)
                for span in spans:
                    gone[span["start"]:span["start"] + span["windows"] + window - 1] = True
                begin = words.starts[words.first[i]:words.first[i + 1]]
                edges = np.append(begin, words.offsets[i + 1])
                lead = words.raw[words.offsets[i]:edges[0]].tobytes()
                turns = np.flatnonzero(np.diff(np.concatenate(([True], gone, [True])).astype(np.int8)))
                texts[i] = (lead + b"".join(words.raw[edges[a]:edges[b]].tobytes()
                                            for a, b in zip(turns[::2], turns[1::2]))).decode()
                removed[i] = gone.sum()
            return [pa.array(texts, pa.string()), counts, removed]

        return cut

    fields = [StructField("text", StringType()), StructField("n_words", LongType()), StructField("n_removed", LongType())]
    return with_text_columns(docs.drop("_gone").join(gone, "doc_id", "left"), start, fields, drop=("_gone",))


def single_spaced(text: Column) -> Column:
    """The words of a text joined by one space."""
    flat = F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\x0c\r", "     ")
    return F.trim(F.when(flat.contains("  "), F.regexp_replace(flat, " +", " ")).otherwise(flat))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and removed words of every document, with a digest of the words that stay."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(single_spaced(F.col("text")), 256).alias("kept_sha256"))
