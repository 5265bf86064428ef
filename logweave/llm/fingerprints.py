"""Fingerprints whose agreement is the similarity of weighted term sets.

Consistent weighted sampling: each of a fingerprint's samples picks one term
of the text, by draws from gamma distributions that belong to the term, and
one of its weight steps.  Two texts pick the same with a chance equal to
their generalised Jaccard similarity, the sum of the smaller weights over the
sum of the larger.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.words import Words, mix, runs, slices
from logweave.session import table_path

SAMPLES = 64
TERM_WORDS = 2
ROWS_PER_PART = 2_000
MOST_PARTS = 20_000
TERMS_AT_ONCE = 1 << 15


class Sampler:
    """Draws consistent samples from weighted terms.

    A term's draws for all samples are rows of three tables of random
    numbers, chosen by three 16-bit parts of its hash.
    """

    def __init__(self, samples: int = SAMPLES, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.step = draw.gamma(2, 1, (1 << 16, samples)).astype(np.float32)
        self.level = np.log(draw.gamma(2, 1, (1 << 16, samples))).astype(np.float32)
        self.shift = draw.random((1 << 16, samples), dtype=np.float32)
        self.samples = samples

    def sample(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """16 bits for each sample of a text; all zero if it has no terms."""
        best = np.full(self.samples, np.inf, np.float32)
        picked = np.zeros(self.samples, np.uint64)
        place = np.arange(self.samples)
        low = np.uint64(0xFFFF)
        for start in range(0, len(terms), TERMS_AT_ONCE):
            part = terms[start:start + TERMS_AT_ONCE]
            logs = np.log(weights[start:start + TERMS_AT_ONCE]).astype(np.float32)[:, None]
            step = self.step[part & low]
            shift = self.shift[(part >> np.uint64(16)) & low]
            stage = np.floor(logs / step + shift)
            value = self.level[(part >> np.uint64(32)) & low] - step * (stage - shift + 1)
            at = value.argmin(axis=0)
            closer = value[at, place] < best
            best = np.where(closer, value[at, place], best)
            found = mix(part[at] + stage[at, place].astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            picked = np.where(closer, found | np.uint64(1), picked)
        return picked.astype(np.uint16)

    def fingerprints(self, texts: list[str]) -> np.ndarray:
        """One row of samples for each text; the terms are its word pairs, weighted by their number."""
        words = Words(pa.array(texts, pa.string()))
        hashes = words.hashes()
        pairs = runs(hashes, TERM_WORDS)
        out = np.zeros((len(texts), self.samples), np.uint16)
        for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
            terms = pairs[a:b - TERM_WORDS + 1] if b - a >= TERM_WORDS else hashes[a:b]
            if len(terms):
                out[i] = self.sample(*np.unique(terms, return_counts=True))
        return out


def in_descending_order(docs: DataFrame, rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """``docs`` cut into parts by ``doc_id``, each followed by the document after it.

    Adds ``part`` and ``guest``.  Within a part rows go from the largest
    ``doc_id`` to the smallest; then comes the guest, a copy of the next part's
    first row, or of the very first one after the last.  So each row's
    successor stands in its own part.  The driver gets two ids per part, of
    which there are at most 20,000.
    """
    parts = min(MOST_PARTS, docs.count() // rows_per_part + 1)
    cuts = docs.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)] or [0.5], 100 * parts)).first()[0]
    cuts = np.unique(np.array(cuts or [], np.int64))

    @F.pandas_udf("long")
    def part_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, ids.to_numpy()))

    placed = docs.withColumn("part", part_of("doc_id"))
    firsts = placed.groupBy("part").agg(F.max("doc_id").alias("doc_id")).orderBy("part").collect()
    hosts = [(firsts[i]["doc_id"], firsts[(i + 1) % len(firsts)]["part"]) for i in range(len(firsts))]
    guests = docs.sparkSession.createDataFrame(hosts, "doc_id long, host long")
    stays = F.struct("part", F.lit(False).alias("guest"))
    visits = F.when(F.col("host").isNotNull(), F.struct(F.col("host").alias("part"), F.lit(True).alias("guest")))
    return placed.join(F.broadcast(guests), "doc_id", "left") \
        .withColumn("_place", F.explode(F.array_compact(F.array(stays, visits)))) \
        .drop("part", "host").select("*", "_place.*").drop("_place") \
        .repartition("part").sortWithinPartitions("part", "guest", F.desc("doc_id"))


def compare_with_next(docs: DataFrame, rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """Fingerprint every text and an edited one, and compare them.

    The edited text has the last half of its characters replaced by the first
    ones of the next document (in descending ``doc_id``; the first follows the
    last), as many as there are.  Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, both fingerprints in hexadecimal and the shares of equal
    samples with the edited text (``near_edited``) and the next document
    (``near_next``).  A null text is empty; texts without words are all alike.
    Rows that share a ``doc_id`` follow each other in any order.
    """
    columns = {"doc_id": pa.int64(), "n_chars": pa.int64(), "edited_sha256": pa.string(), "fingerprint": pa.string(),
               "edited_fingerprint": pa.string(), "near_edited": pa.float64(), "near_next": pa.float64()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler()
        held: tuple[list, list, list] = ([], [], [])
        for batch in slices(batches):
            ids, texts, guests = (old + batch.column(c).to_pylist() for old, c in zip(held, ("doc_id", "text", "guest")))
            held = ids[-1:], texts[-1:], guests[-1:]
            texts = [t or "" for t in texts]
            at = [i for i in range(len(ids) - 1) if not guests[i]]
            edited = [texts[i][:len(texts[i]) - len(texts[i]) // 2] + texts[i + 1][:len(texts[i]) // 2] for i in at]
            own, other = sampler.fingerprints(texts), sampler.fingerprints(edited)
            index = np.array(at, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip((
                [ids[i] for i in at], [len(texts[i]) for i in at],
                [hashlib.sha256(t.encode()).hexdigest() for t in edited],
                [own[i].tobytes().hex() for i in at], [x.tobytes().hex() for x in other],
                (own[index] == other).mean(axis=1), (own[index] == own[index + 1]).mean(axis=1)), columns.values())],
                names=list(columns))

    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")
    return in_descending_order(docs.select("doc_id", "text"), rows_per_part).mapInArrow(run, schema)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint all documents."""
    return compare_with_next(spark.read.parquet(table_path(tables_dir, "documents")))
