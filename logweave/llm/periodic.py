"""Stretches of text that repeat the same few words over and over.

A run is a stretch of words with a period of at most half its length that no
neighbouring word continues.  Each run contains a Lyndon word of its period's
length, which is the longest one from its position under one of two orders of
the words.  So these are the only candidates: two common extensions, to the
right and to the left, tell how far each one's period holds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from logweave.llm.repeats import single_spaced
from logweave.llm.suffix_tree import SuffixTree
from logweave.llm.words import Words, with_text_columns

#: The fewest words of a run.
SHORTEST = 12

RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])


def recurring_stretches(words: np.ndarray, owner: np.ndarray, shortest: int = SHORTEST) -> list[np.ndarray]:
    """Places of words, in stretches outside of which no run can be.

    Every word of a run occurs in it twice.  So a word that occurs once in its
    stretch ends it, and what is left on both sides is looked at again, until
    nothing changes.  A stretch never has words of two owners.
    """
    places, part = np.arange(len(words)), owner.astype(np.int64)
    _, words = np.unique(words, return_inverse=True)
    while len(places):
        _, which, counts = np.unique(part * (len(words) + 1) + words[places], return_inverse=True, return_counts=True)
        kept = counts[which] > 1
        new = np.append(True, (np.diff(places) > 1) | (np.diff(part) != 0)) if kept.all() else \
            np.append(True, (np.diff(places[kept]) > 1) | (np.diff(part[kept]) != 0))[:kept.sum()]
        before, places = len(places), places[kept]
        part = np.cumsum(new)
        long_enough = np.bincount(part)[part] >= shortest if len(part) else kept[:0]
        places, part = places[long_enough], part[long_enough]
        if len(places) == before:
            return np.split(places, np.flatnonzero(np.diff(part)) + 1)
    return []


def _lyndon_ends(rank: np.ndarray) -> np.ndarray:
    """Where the longest Lyndon word from each position ends: at the next smaller suffix."""
    ranks, ends = rank.tolist(), [0] * (len(rank) - 1)
    for i in range(len(ends) - 1, -1, -1):
        end = i + 1
        while ranks[end] > ranks[i]:
            end = ends[end]
        ends[i] = end
    return np.array(ends, np.int64)


def find_runs(words: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """All runs of at least ``shortest`` words and two periods, as rows of start, length and smallest period."""
    _, numbers = np.unique(words, return_inverse=True)
    size = len(numbers)
    if not size:
        return np.zeros((0, 3), np.int64)
    ahead, behind = SuffixTree(numbers.tolist()), SuffixTree(numbers[::-1].tolist())
    start = np.tile(np.arange(size), 2)
    end = np.concatenate((_lyndon_ends(ahead.rank), _lyndon_ends(ahead.other_rank)))
    period = end - start
    first = start - behind.common(size - start, size - end)
    length = end + ahead.common(start, end) - first
    found = np.stack((first, length, period), axis=1)[length >= np.maximum(shortest, 2 * period)]
    return np.unique(found, axis=0)[:, [0, 1, 2]]


def _sorted(found: np.ndarray) -> np.ndarray:
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def collapse_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``docs`` with only the first period of each run left in its texts.

    A word is a stretch without space, tab or line breaks; two are the same if
    their 64-bit hashes are.  ``runs`` lists every run's start (words before
    it), length and smallest period in words, by start and period.  A word goes
    from ``text`` if it lies in some run behind that run's first period, with the
    white space after it; texts that lose nothing are unchanged and null stays
    null.  Repeated rows are treated each by itself; a column named ``runs`` is
    replaced and all others pass through.
    """
    def start():
        def collapse(batch: pa.RecordBatch) -> list:
            words = Words(batch.column("text"))
            hashes = words.hashes()
            owner = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
            found: list[list[np.ndarray]] = [[] for _ in range(batch.num_rows)]
            for places in recurring_stretches(hashes, owner, shortest):
                text = owner[places[0]]
                offset = places[0] - words.first[text]
                found[text].append(find_runs(hashes[places], shortest) + [offset, 0, 0])
            texts, runs = batch.column("text").to_pylist(), []
            for i, parts in enumerate(found):
                every = _sorted(np.concatenate(parts)) if parts else np.zeros((0, 3), np.int64)
                runs.append([dict(zip(RUN.names, row)) for row in every.tolist()])
                if len(every):
                    texts[i] = _without(words, i, every)
            return [pa.array(texts, pa.string()), pa.array(runs, pa.list_(pa.struct([(n, pa.int64()) for n in RUN.names])))]

        return collapse

    return with_text_columns(docs, start, [StructField("text", StringType()), StructField("runs", ArrayType(RUN))])


def _without(words: Words, text: int, runs: np.ndarray) -> str:
    """A text without the words behind the first period of its runs."""
    first, last = words.first[text], words.first[text + 1]
    change = np.zeros(last - first + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    gone = np.cumsum(change[:-1]) > 0
    edges = np.append(words.starts[first:last], words.offsets[text + 1])
    turns = np.flatnonzero(np.diff(np.concatenate(([True], gone, [True])).astype(np.int8)))
    kept = [words.raw[edges[a]:edges[b]].tobytes() for a, b in zip(turns[::2], turns[1::2])]
    return (words.raw[words.offsets[text]:edges[0]].tobytes() + b"".join(kept)).decode()


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of every document: their number, the greatest, and digests of all runs and of the words left.

    Of equally long runs the first counts, then that of the smallest period.
    ``exponent_milli`` is the number of periods in it, in thousandths.  A text
    without runs has nulls there.
    """
    found = collapse_runs(docs.select("doc_id", "text"))
    greatest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return found.withColumn("best", greatest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"), F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2(single_spaced(F.col("text")), 256).alias("collapsed_sha256"))
