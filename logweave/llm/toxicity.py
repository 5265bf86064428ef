"""A toxicity classifier that does not hold mentions of groups against a text.

A logistic regression on the words of a text and their beginnings, which also
catch insults inside longer words.  Each labelled text
that names a group is also read with that name swapped for a comparable one,
and the training penalises any difference between the two scores.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField

from logweave.llm.words import PUNCTUATION, Words, stored, with_text_columns
from logweave.session import table_path

#: Names of groups that can stand for each other in a sentence.
GROUPS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("female", "male"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "natives"), ("disabled", "blind", "deaf"), ("old", "young"),
)
SWAPS = {name: group[(i + 1) % len(group)] for group in GROUPS for i, name in enumerate(group)}
NAMES = re.compile(r"\b(" + "|".join(SWAPS) + r")\b", re.IGNORECASE)

SAMPLE_ROWS = 8_192
FEATURES = 256
#: Lengths in bytes of the word beginnings that count as terms beside whole words.
BEGINNINGS = (5, 6, 7, 8)
#: A term weighs anew for each time that it occurs, up to so many.
LEVELS = 3
MIN_TEXTS = 4
MIN_CHI_SQUARE = 20.0
SWAP_PENALTY = 10.0
RIDGE = 0.1


class ToxicityModel(NamedTuple):
    """Sorted hashes of terms, ``LEVELS`` weights for each, and the logit of a text without them."""

    terms: np.ndarray
    weights: np.ndarray
    offset: float


def swapped(text: str) -> str:
    """The text with every group name exchanged for the next of its kind."""
    return NAMES.sub(lambda m: SWAPS[m[0].lower()], text)


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words and their beginnings as hashes, each with the number of its text."""
    words = Words(texts, lower=True, separator=PUNCTUATION)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
    lengths = words.ends - words.starts
    owners, terms = [owner], [words.hashes()]
    for size in BEGINNINGS:
        long = np.flatnonzero(lengths >= size)
        owners.append(owner[long])
        terms.append(words.hashes(longest=size)[long] + np.uint64(size))
    return np.concatenate(owners), np.concatenate(terms).view(np.int64)


def _columns(texts: pa.Array, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and feature number of all features in the texts: a known term once, twice, and so on."""
    owner, terms = _terms(texts)
    if not len(terms) or not len(known):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(known, terms), len(known) - 1)
    hit = np.flatnonzero(known[at] == terms)
    pairs, counts = np.unique(owner[hit] * len(known) + at[hit], return_counts=True)
    counts = np.minimum(counts, LEVELS)
    level = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    pairs = np.repeat(pairs, counts)
    return pairs // len(known), pairs % len(known) * LEVELS + level


def _fit(rows: np.ndarray, columns: np.ndarray, labels: np.ndarray, changes: np.ndarray, size: int,
         ridge: float, penalty: float) -> tuple[np.ndarray, float]:
    """Newton steps on the logistic loss plus the squared score changes."""
    x = np.zeros((len(labels), size + 1), np.float32)
    x[rows, columns], x[:, size] = 1, 1
    inertia = np.diag(np.append(np.full(size, ridge), 1e-3))
    inertia[:size, :size] += penalty * (changes.T @ changes)
    weights = np.zeros(size + 1)
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (chance - labels) + inertia @ weights
        bend = (x * (chance * (1 - chance))[:, None].astype(np.float32)).T @ x + inertia
        step = np.linalg.solve(bend + 1e-6 * np.eye(size + 1), slope)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights[:size], float(weights[size])


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, features: int = FEATURES,
                 swap_penalty: float = SWAP_PENALTY) -> ToxicityModel:
    """Learn from the texts of ``docs`` that ``labels`` (``doc_id``, ``toxic``) marks 0 or 1.

    About ``sample_rows`` labelled rows, chosen by a hash of ``doc_id``, are used
    at most; that bounds the table sent to all tasks and what training holds.
    The ``features`` terms most unevenly spread over both classes get weights,
    besides the names of groups.  Rows without a label or text are left out;
    without any row every text scores one half.
    """
    marked = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").alias("_label"))
    share = min(1.0, sample_rows / max(1, marked.count()))
    chosen = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    texts = stored(docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id"),
                   "toxicity-sample")

    total, toxic = texts.agg(F.count("*"), F.coalesce(F.sum("_label"), F.lit(0))).first()
    if not total:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 0.0)

    def start():
        def levels(batch: pa.RecordBatch) -> list:
            owner, terms = _terms(batch.column("text"))
            bounds = np.searchsorted(np.sort(owner), np.arange(batch.num_rows + 1))
            order = np.argsort(owner, kind="stable")
            found = [np.unique(terms[order[a:b]], return_counts=True) for a, b in zip(bounds[:-1], bounds[1:])]
            return [pa.array([t for t, _ in found], pa.list_(pa.int64())),
                    pa.array([np.minimum(n, LEVELS) for _, n in found], pa.list_(pa.int64()))]

        return levels

    read = with_text_columns(texts, start, [StructField("_terms", ArrayType(LongType())),
                                            StructField("_counts", ArrayType(LongType()))], drop=("text",))
    seen = read.select("_label", F.explode(F.arrays_zip("_terms", "_counts")).alias("x")).groupBy("x._terms").agg(*(
        x for level in range(1, LEVELS + 1) for x in (
            F.count_if(F.col("x._counts") >= level).alias(f"n{level}"),
            F.count_if((F.col("x._counts") >= level) & (F.col("_label") == 1)).alias(f"bad{level}"))))
    rate = (toxic + 0.5) / (total + 1)
    uneven = F.greatest(*(F.pow(F.col(f"bad{i}") - F.col(f"n{i}") * rate, 2) / F.greatest(F.col(f"n{i}"), F.lit(MIN_TEXTS))
                          / (rate * (1 - rate)) for i in range(1, LEVELS + 1)))
    ranked = seen.where(F.col("n1") >= MIN_TEXTS).select("_terms", uneven.alias("uneven")) \
        .where(F.col("uneven") >= MIN_CHI_SQUARE).orderBy(F.desc("uneven"), "_terms").limit(features)
    names = _terms(pa.array(list(SWAPS)))[1][:len(SWAPS)]
    known = np.unique(np.append(names, [r["_terms"] for r in ranked.select("_terms").collect()]).astype(np.int64))

    def select():
        def narrow(batch: pa.RecordBatch) -> list:
            other = pa.array([swapped(t) for t in batch.column("text").to_pylist()], pa.string())
            out = []
            for text in (batch.column("text"), other):
                owner, column = _columns(text, known)
                bounds = np.searchsorted(owner, np.arange(batch.num_rows + 1))
                out.append(pa.array([column[a:b] for a, b in zip(bounds[:-1], bounds[1:])], pa.list_(pa.int64())))
            return out

        return narrow

    read = with_text_columns(texts, select, [StructField("_own", ArrayType(LongType())),
                                             StructField("_swapped", ArrayType(LongType()))], drop=("text",)).collect()
    rows = np.repeat(np.arange(len(read)), [len(r["_own"]) for r in read])
    columns = np.array([c for r in read for c in r["_own"]], np.int64)
    changed = [r for r in read if r["_own"] != r["_swapped"]]
    size = len(known) * LEVELS
    changes = np.zeros((len(changed), size), np.float32)
    for i, r in enumerate(changed):
        changes[i, r["_own"]] += 1
        changes[i, r["_swapped"]] -= 1
    weights, offset = _fit(rows, columns, np.array([r["_label"] for r in read], float), changes, size,
                           RIDGE, swap_penalty)
    return ToxicityModel(known, weights, offset)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity``, the chance from 0 to 1 that the whole text is toxic.

    A null or empty text has no words and gets the chance of a text without
    any telling word.
    """

    def start():
        def score(batch: pa.RecordBatch) -> list:
            text, column = _columns(batch.column("text"), model.terms)
            logits = model.offset + np.bincount(text, model.weights[column], batch.num_rows)
            return [1 / (1 + np.exp(-np.clip(logits, -500, 500)))]

        return score

    return with_text_columns(docs, start, [StructField("toxicity", DoubleType())])


def fold(folds: int = 5) -> Column:
    """A document's fold, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` less those that a classifier learnt from ``labels`` finds toxic."""
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.where("toxicity < 0.5").select(*docs.columns)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by a classifier that has not seen the labels of fold 0."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    scored = score_toxicity(docs, fit_toxicity(docs, labels.where(fold() != 0)))
    return scored.select("doc_id", (fold() == 0).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
