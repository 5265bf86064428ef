"""Joining texts whose word n-grams overlap, by a forest of MinHash signatures.

Each text has one MinHash signature per tree.  Texts are similar candidates
if they share a prefix of the signature in some tree: the longest prefix by
which a pair just at the threshold is still found with the wanted probability.
Candidates are then compared by their real n-grams.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from logweave.llm.components import component_roots
from logweave.llm.words import Words, mix, runs, slices, stored, with_text_columns
from logweave.session import table_path

NGRAM = 5
SIMILARITY = 0.8
TREES = 20
RECALL = 0.999
BLOCK = 512


def prefix_length(similarity: float, trees: int, recall: float, longest: int = 16) -> int:
    """The longest signature prefix by which ``trees`` trees reach ``recall``.

    Starts from the longest and shortens it: two texts agree on a prefix
    of ``n`` values with probability ``similarity ** n``.  Raises an error if
    even one value is too long.
    """
    length = longest
    while length > 1 and 1 - (1 - similarity ** length) ** trees < recall:
        length -= 1
    if 1 - (1 - similarity ** length) ** trees < recall:
        raise ValueError(f"{trees} trees can't find pairs of similarity {similarity} with a recall of {recall}")
    return length


def ngrams(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's word n-grams, and where each text's begin.

    A text with fewer words than ``size`` counts as one n-gram.
    """
    hashes = words.hashes()
    counts = np.diff(words.first)
    number = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate(([0], np.cumsum(number)))
    grams = runs(np.concatenate((hashes, np.zeros(size, np.uint64))), size)
    owner = np.repeat(np.arange(len(counts)), number)
    found = grams[np.arange(first[-1]) - first[owner] + words.first[owner]]
    for text in np.flatnonzero((counts > 0) & (counts < size)):
        own = np.concatenate((hashes[words.first[text]:words.first[text + 1]], np.zeros(size, np.uint64)))[:size]
        found[first[text]] = runs(own, size)[0]
    return found, first


def _signed(docs: DataFrame, ngram: int, trees: int, length: int) -> DataFrame:
    """Every document with a digest of its text and one prefix hash per tree."""
    seeds = mix(np.arange(1, trees * length + 1, dtype=np.uint64)) | np.uint64(1)

    def start():
        def sign(batch: pa.RecordBatch) -> list:
            found, first = ngrams(Words(batch.column("text")), ngram)
            filled = np.flatnonzero(np.diff(first))
            prefixes = np.zeros((trees, len(filled)), np.uint64)
            if len(filled):
                for i, seed in enumerate(seeds):
                    lowest = np.minimum.reduceat((found ^ seed) * seed, first[filled])
                    prefixes[i // length] = mix(prefixes[i // length] + lowest)
            values: list = [None] * batch.num_rows
            for i, row in zip(filled.tolist(), prefixes.T.view(np.int64)):
                values[i] = row
            digests = [hashlib.blake2b((t or "").encode(), digest_size=16).digest() for t in batch.column("text").to_pylist()]
            return [pa.array(digests, pa.binary()), pa.array(values, pa.list_(pa.int64()))]

        return sign

    fields = [StructField("digest", BinaryType()), StructField("prefixes", ArrayType(LongType()))]
    return with_text_columns(docs.select("doc_id", "text"), start, fields, drop=("text",))


def _cells(texts: DataFrame, block: int) -> DataFrame:
    """Where each text meets its candidates: ``doc_id``, ``copies``, ``buckets`` and ``cells``.

    Texts with a common prefix share a bucket; of buckets with the same texts
    one is kept.  A bucket of more than ``block`` texts is dealt out to parts, and
    every two parts meet in a cell of their own.
    """
    placed = texts.select("doc_id", F.posexplode("prefixes").alias("tree", "prefix"))
    buckets = placed.groupBy("tree", "prefix").agg(
        F.count("*").alias("size"), F.expr("bit_xor(xxhash64(doc_id))").alias("one"),
        F.expr("bit_xor(xxhash64(doc_id, 1))").alias("two")).where("size > 1") \
        .groupBy("size", "one", "two").agg(F.min(F.struct("tree", "prefix")).alias("bucket")).select("bucket.*", "size")
    part, parts = F.pmod(F.xxhash64("doc_id"), F.col("parts")), F.ceil(F.col("size") / block)
    met = placed.join(buckets, ["tree", "prefix"]).withColumn("parts", parts).withColumn("part", part)
    return met.groupBy("doc_id").agg(
        F.collect_list(F.struct("tree", "prefix")).alias("buckets"),
        F.flatten(F.collect_list(F.transform(
            F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
            lambda other: F.struct("tree", "prefix", F.least("part", other).alias("low"),
                                   F.greatest("part", other).alias("high"), F.col("part").alias("part"))))).alias("cells"))


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Jaccard similarity of every two sets of hashes."""
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.zeros((len(sets), len(sets)), np.float32)
    shared = count > 1
    number = np.cumsum(shared) - 1
    use = shared[column]
    owner, column = owner[use], number[column[use]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    step = max(1, (16 << 20) // len(sets) // 4)
    for low in range(0, int(shared.sum()), step):
        a, b = np.searchsorted(column, (low, low + step))
        present = np.zeros((len(sets), step), np.float32)
        present[owner[a:b], column[a:b] - low] = 1
        common += present @ present.T
    return common / (sizes[:, None] + sizes[None, :] - common)


def _compare(cell: dict, rows: list[dict], ngram: int, similarity: float, trees: int) -> Iterator[tuple]:
    """Each linked text of a cell, the lowest text that links lead to, and the number of its links."""
    if len(rows) < 2:
        return
    found, first = ngrams(Words(pa.array([r["text"] for r in rows], pa.string())), ngram)
    alike = overlaps([np.unique(found[a:b]) for a, b in zip(first[:-1], first[1:])]) >= similarity - 1e-6
    np.fill_diagonal(alike, False)
    part = np.array([r["part"] for r in rows])
    if cell["low"] != cell["high"]:
        alike &= part[:, None] != part[None, :]
    # A pair that shares several buckets counts in the first of them only.
    prefixes = np.zeros((len(rows), trees), np.int64)
    known = np.zeros((len(rows), trees), bool)
    for i, row in enumerate(rows):
        for bucket in row["buckets"]:
            prefixes[i, bucket["tree"]], known[i, bucket["tree"]] = bucket["prefix"], True
    counted = alike.copy()
    for tree in range(cell["tree"]):
        same = known[:, tree]
        counted &= ~((prefixes[:, None, tree] == prefixes[None, :, tree]) & same[:, None] & same[None, :])
    ids, copies = np.array([r["doc_id"] for r in rows]), np.array([r["copies"] for r in rows])
    links = counted @ copies
    lowest, before = ids, None
    while before is None or (lowest != before).any():
        before = lowest
        lowest = np.minimum(before, np.where(alike, before[None, :], before[:, None]).min(axis=1))
    for i in np.flatnonzero(alike.any(axis=1)):
        yield int(ids[i]), int(lowest[i]), int(links[i])


def _links(met: DataFrame, ngram: int, similarity: float, trees: int) -> DataFrame:
    """Compare the texts of every cell; rows come sorted by cell."""
    keys = ["tree", "prefix", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, rows, out = None, [], []
        for batch in slices(batches):
            for row in batch.to_pylist():
                key = {k: row[k] for k in keys}
                if key != cell:
                    out += _compare(cell, rows, ngram, similarity, trees)
                    cell, rows = key, []
                rows.append(row)
            if len(out) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*out)], names=["a", "b", "links"])
                out = []
        out += _compare(cell, rows, ngram, similarity, trees)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*out)], names=["a", "b", "links"])

    return met.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "a long, b long, links long")


def similar_classes(docs: DataFrame, ngram: int = NGRAM, similarity: float = SIMILARITY, trees: int = TREES,
                    recall: float = RECALL, block: int = BLOCK) -> DataFrame:
    """The class of similar documents that each document belongs to.

    Returns ``doc_id``, ``class_id`` (the lowest ``doc_id`` that links lead
    to) and ``n_links``, the number of other documents whose n-grams have a
    Jaccard similarity of at least ``similarity``.  Identical texts are
    compared once and count as linked.  A text shorter than an n-gram is
    linked with its copies only; null and word-less texts are classes of their
    own without links.  Repeated rows of one ``doc_id`` count as copies.
    """
    length = prefix_length(similarity, trees, recall)
    signed = stored(_signed(docs, ngram, trees, length), "similar-signatures")
    texts = signed.where("prefixes is not null").groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("prefixes").alias("prefixes"))
    texts = stored(texts, "similar-texts")
    cells = _cells(texts.where(F.size("prefixes") > 0), block)
    met = docs.select("doc_id", "text").join(cells.join(texts.select("doc_id", "copies"), "doc_id"), "doc_id") \
        .select("doc_id", "text", "copies", "buckets", F.explode("cells").alias("cell")) \
        .select("doc_id", "text", "copies", "buckets", "cell.*")
    links = stored(_links(met, ngram, similarity, trees), "similar-links")
    roots = component_roots(links.select("a", "b")).select(F.col("a").alias("first_id"), F.col("b").alias("root"))
    degrees = links.groupBy(F.col("a").alias("first_id")).agg(F.sum("links").alias("links"))
    members = texts.select("digest", F.col("doc_id").alias("first_id"), "copies") \
        .join(degrees, "first_id", "left").join(roots, "first_id", "left")
    own = F.col("prefixes").isNotNull()
    return signed.join(members, "digest", "left").select(
        "doc_id", F.when(own, F.coalesce("root", "first_id")).otherwise(F.col("doc_id")).alias("class_id"),
        F.when(own, F.coalesce("links", F.lit(0)) + F.col("copies") - 1).otherwise(0).cast("long").alias("n_links"))


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """``docs`` without those that are similar to others, but for one of each class.

    Rows with a null ``doc_id`` all stay and are compared with no others.
    """
    named = docs.where("doc_id is not null")
    kept = similar_classes(named).where("doc_id = class_id").select("doc_id").distinct()
    return named.join(kept, "doc_id", "left_semi").select(*docs.columns).unionByName(docs.where("doc_id is null"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class and number of links of every document."""
    return similar_classes(spark.read.parquet(table_path(tables_dir, "documents")))
