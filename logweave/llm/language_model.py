"""Scoring documents by a language model of the corpus itself.

The model is built from the trigrams of all words of all training documents.
Every trigram, of training texts and of those to score, goes to the part of
its middle word.  There all trigrams and pairs that begin with this word are
together, so each part counts its own, keeps them in a trie, and scores what
came to it.  No task holds the whole model.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm.ngram_trie import NgramTrie, places_of, write_trie
from logweave.llm.words import Words, mix, slices, stored
from logweave.session import table_path

#: Words that are counted in place: those most frequent in a sample of the documents.
COMMON = 1 << 18
SAMPLE_ROWS = 20_000
#: Tokens that a part of the model has on average.
PART_TOKENS = 1 << 20
#: Stands for the end of a text among the hashes of words.
END = 0
DISCOUNT = 0.75

PACKED = "part int, slice long, ids array<long>, sizes binary, number int, grams binary, hashes binary"
RARE = "part int, rare binary, n binary, n_words long"
#: Rare words that a task packs at a time.
PACKED_WORDS = 1 << 20
#: Trigrams that are looked up in a trie at a time.
SCORED_TOGETHER = 1 << 18


class Vocabulary:
    """Sorted hashes of the common words."""

    def __init__(self, words: np.ndarray):
        self.words = np.sort(words)

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each word, or -1 for a rare one."""
        if not len(self.words):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, -1)


def _hashes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    words = Words(batch.column("text"), lower=True)
    return words.hashes().view(np.int64), words.first


def common_words(docs: DataFrame, most: int = COMMON, sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Hashes of the most frequent words in about ``sample_rows`` texts, commonest first."""
    share = min(1.0, sample_rows / max(1, docs.count()))
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=16 << 20):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.unique(_hashes(batch)[0], return_counts=True)],
                                             names=["word", "n"])

    counts = sample.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.orderBy(F.desc("n"), "word").limit(most).select("word").toArrow().column(0).to_numpy()


def _trigrams(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The two words before each token, the token, and its text; every text starts after two ends and has one."""
    hashes, first = _hashes(batch)
    owner = np.repeat(np.arange(batch.num_rows), np.diff(first) + 1)
    words = np.full(len(owner), END, np.int64)
    words[np.arange(len(hashes)) + np.repeat(np.arange(batch.num_rows), np.diff(first))] = hashes
    before = np.concatenate(([END], words[:-1]))
    earlier = np.concatenate(([END], before[:-1]))
    earlier[first[:-1] + np.arange(batch.num_rows)] = END
    return earlier, before, words, owner


def _part(before: np.ndarray, parts: int) -> np.ndarray:
    return (mix(before.view(np.uint64)) % np.uint64(parts)).astype(np.int32)


def _counts(docs: DataFrame, vocabulary: Vocabulary) -> tuple[np.ndarray, int, int]:
    """Counts of the common words in ``docs``, of all words, and of texts."""
    size = len(vocabulary.words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size + 2, np.int64)
        for batch in slices(batches):
            hashes, _ = _hashes(batch)
            places = vocabulary.look_up(hashes)
            totals[:size] += np.bincount(places[places >= 0], minlength=size)
            totals[size:] += len(hashes), batch.num_rows
        keys = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(totals[keys])], names=["key", "n"])

    table = docs.select("text").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(size + 2, np.int64)
    totals[table.column("key").to_numpy()] = table.column("n").to_numpy()
    return totals[:size], int(totals[size]), int(totals[size + 1])


def _rare_words(texts: DataFrame, shared, parts: int) -> DataFrame:
    """The count in training of each rare word, for every part that needs it: ``part``, ``rare`` and ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value[0]
        for batch in slices(batches):
            _, before, words, owner = _trigrams(batch)
            rare = np.flatnonzero((vocabulary.look_up(words) < 0) & (words != END))
            train = batch.column("train").to_numpy(zero_copy_only=False)[owner[rare]].astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(_part(before[rare], parts)), pa.array(words[rare]), pa.array(train)],
                                             names=["part", "rare", "n"])

    needed = texts.select("text", "train").mapInArrow(run, "part int, rare long, n long") \
        .groupBy("part", "rare").agg(F.sum("n").alias("n"))
    counted = needed.select("part", "rare", F.sum("n").over(Window.partitionBy("rare")).alias("n"))
    return stored(counted.mapInArrow(_pack_words, RARE), "language-model-words")


def _pack_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Many words of one part in one row; ``n_words`` counts those of training, each in one of its parts.

    Rows of one word follow each other.
    """
    held: list[pa.RecordBatch] = []
    last = None

    def packed() -> pa.RecordBatch:
        nonlocal last
        part, rare, n = (np.concatenate([b.column(c).to_numpy() for b in held]) for c in ("part", "rare", "n"))
        first = np.append(last is None or rare[0] != last, rare[1:] != rare[:-1]) & (n > 0)
        last = rare[-1]
        order = np.argsort(part, kind="stable")
        part, rare, n, first = part[order], rare[order], n[order], first[order]
        heads = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        ends = np.append(heads[1:], len(part))
        return pa.RecordBatch.from_arrays(
            [pa.array(part[heads], pa.int32()), *(pa.array([x[a:b].tobytes() for a, b in zip(heads, ends)], pa.binary()) for x in (rare, n)),
             pa.array(np.add.reduceat(first.astype(np.int64), heads))], names=["part", "rare", "n", "n_words"])

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
        if sum(b.num_rows for b in held) >= PACKED_WORDS:
            yield packed()
            held = []
    if held:
        yield packed()


def _packed(texts: DataFrame, shared, parts: int) -> DataFrame:
    """The trigrams of each slice of texts, packed by part, and the slice's documents.

    Common words go by their places, the end by the place after them, and
    only rare words by their hashes.
    """
    names = [c.split()[0] for c in PACKED.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value[0]
        for batch in slices(batches):
            *trigrams, owner = _trigrams(batch)
            number = batch.column("row")[0].as_py()
            train = batch.column("train").to_numpy(zero_copy_only=False)[owner]
            part = _part(trigrams[1], parts)
            order = np.lexsort((trigrams[1], part))
            part = part[order]
            hashes = np.stack(trigrams)[:, order]
            # Each word is looked up once; those before it follow by shifting, and every text starts after ends.
            word = np.where(trigrams[2] == END, len(vocabulary.words), vocabulary.look_up(trigrams[2])).astype(np.int32)
            before = np.append(np.int32(len(vocabulary.words)), word[:-1])
            earlier = np.append(np.int32(len(vocabulary.words)), before[:-1])
            earlier[np.append(True, owner[1:] != owner[:-1])] = len(vocabulary.words)
            codes = np.stack([earlier, before, word, (owner * 2 + train).astype(np.int32)])[:, order]
            heads = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
            ends = np.append(heads[1:], len(part))
            grams = [pa.compress(codes[:, a:b].tobytes(), "zstd", asbytes=True) for a, b in zip(heads, ends)]
            rare = [hashes[:, a:b][codes[:3, a:b] < 0].tobytes() for a, b in zip(heads, ends)]
            sizes = np.bincount(owner, minlength=batch.num_rows).tobytes()
            yield pa.RecordBatch.from_arrays([
                pa.array([number % parts, *part[heads].tolist()], pa.int32()),
                pa.array([number] * (len(heads) + 1), pa.int64()),
                pa.array([batch.column("doc_id").to_pylist()] + [None] * len(heads), pa.list_(pa.int64())),
                pa.array([sizes] + [None] * len(heads), pa.binary()),
                pa.array([None, *(ends - heads).tolist()], pa.int32()),
                *(pa.array([None, *x], pa.binary()) for x in (grams, rare))], names=names)

    return texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(run, PACKED)


def _numbered(found: list[dict], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The trigrams of a part by numbers of its own, whose they are, and what the numbers stand for.

    The first numbers are places of common words and the end, the others rare words by rising hash.
    """
    stop = np.cumsum([0] + [r["number"] for r in found])
    codes = np.empty((4, stop[-1]), np.int32)
    met = np.zeros(len(vocabulary.words) + 1, bool)
    for r, a, b in zip(found, stop, stop[1:]):
        codes[:, a:b] = np.frombuffer(pa.decompress(r.pop("grams"), 16 * r["number"], "zstd"), np.int32).reshape(4, -1)
        met[codes[:3, a:b][codes[:3, a:b] >= 0]] = True
    common = np.flatnonzero(met)
    numbers = np.cumsum(met, dtype=np.int32) - np.int32(1)
    # Hashes are listed row by row for each slice.
    hashes, which = np.unique(np.concatenate([np.frombuffer(r.pop("hashes"), np.int64) for r in found]), return_inverse=True)
    done = 0
    for a, b in zip(stop, stop[1:]):
        grams = codes[:3, a:b]
        rare = grams < 0
        count = int(rare.sum())
        grams[:] = numbers[grams]
        grams[rare] = len(common) + which[done:done + count]
        done += count
    return codes[:3], codes[3], common, hashes


def _keys(trigrams: np.ndarray, size: int) -> np.ndarray:
    """One number for each trigram of words below ``size``, in the order of the trigrams."""
    key = trigrams[0] * np.int64(size)
    key += trigrams[1]
    if size >= 1 << 21:
        # Pairs and words together would not fit 64 bits.
        key = np.unique(key, return_inverse=True)[1]
    key *= size
    key += trigrams[2]
    return key


def _score_part(rows: list[dict], vocabulary: Vocabulary, counts: np.ndarray, ends: int, total: float,
                discount: float) -> Iterator[dict]:
    """Build the trie of one part, and score the trigrams of every slice with it."""
    found = [r for r in rows if r["grams"] is not None]
    yield from ({"slice": r["slice"], "ids": r["ids"], "sizes": r["sizes"]} for r in rows if r["ids"] is not None)
    if not found:
        return
    trigrams, at, common, hashes = _numbered(found, vocabulary)
    number = np.concatenate((np.append(counts, ends)[common], np.zeros(len(hashes), np.int64)))
    for r in rows:
        if r["rare"] is not None:
            number[len(common) + np.searchsorted(hashes, np.frombuffer(r["rare"], np.int64))] = np.frombuffer(r["n"], np.int64)
    size = len(number)
    first, which = places_of(_keys(trigrams, size))
    # From here on each distinct trigram is kept once, and of every token only its place among them.
    grams, at = trigrams[:, first], at.copy()
    del trigrams, first
    seen = np.bincount(which[at & 1 > 0], minlength=grams.shape[1]).astype(np.int32)
    with tempfile.TemporaryDirectory() as folder:
        write_trie(folder, grams[:, seen > 0], seen[seen > 0], size, discount, (number + 0.5) / total)
        trie = NgramTrie(folder)
        scores = np.concatenate([trie.log10(grams[:, i:i + SCORED_TOGETHER]) for i in range(0, grams.shape[1], SCORED_TOGETHER)])
    stop = np.cumsum([r["number"] for r in found])
    for row, a, b in zip(found, np.concatenate(([0], stop[:-1])), stop):
        texts, of = np.unique(at[a:b] >> 1, return_inverse=True)
        count = number[grams[2, which[a:b]]]
        yield {"slice": row["slice"], "at": texts.astype(np.uint32).tobytes(), "score": np.bincount(of, scores[which[a:b]]).astype(np.float32).tobytes(),
               "base": np.bincount(of, np.log10(count + 0.5)).tobytes(),
               "known": np.bincount(of, count > 0).astype(np.uint32).tobytes()}


def _by(key: str, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[dict]]]:
    """Sorted rows in groups of the same ``key``; only one group's rows are taken out of Arrow at a time."""
    opened = (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows))
    for value, rows in groupby(opened, lambda row: row[key]):
        yield value, list(rows)


def score_texts(docs: DataFrame, training: Column, common: int = COMMON, part_tokens: int = PART_TOKENS,
                discount: float = DISCOUNT) -> DataFrame:
    """Log10 probabilities of all texts by a model of those for which ``training`` holds.

    A text's tokens are its words, with A to Z in lower case, and one end.
    Words are told apart by 64-bit hashes; all that training lacks are one
    unknown word.  Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that
    training has), ``train_tokens``, ``base_score`` (single tokens with half a
    count added to each) and ``score``, by each token's two words before.  A
    null text has only its end.  Each row is scored by itself, also if
    ``doc_id`` repeats.
    """
    texts = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("train"))
    vocabulary = Vocabulary(common_words(texts.where("train"), common))
    counts, words, ends = _counts(texts.where("train"), vocabulary)
    tokens = words + ends
    parts = tokens // part_tokens + 1
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, counts))
    rare = _rare_words(texts, shared, parts)
    distinct = int((counts > 0).sum()) + (ends > 0) + (rare.agg(F.sum("n_words")).first()[0] or 0)
    total = tokens + 0.5 * (distinct + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _by("part", batches):
            out = list(_score_part(rows, *shared.value, ends, total, discount))
            if out:
                yield pa.RecordBatch.from_pylist(out, schema=pa.schema([
                    ("slice", pa.int64()), ("ids", pa.list_(pa.int64())),
                    *((c, pa.binary()) for c in ("sizes", "at", "score", "base", "known"))]))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _by("slice", batches):
            ids, sizes = next((r["ids"], np.frombuffer(r["sizes"], np.int64)) for r in rows if r["ids"] is not None)
            sums = np.zeros((3, len(ids)))
            for r in rows:
                if r["at"] is not None:
                    sums[:, np.frombuffer(r["at"], np.uint32)] += [
                        np.frombuffer(r[c], kind) for c, kind in (("known", np.uint32), ("base", float), ("score", np.float32))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes), pa.array(sums[0].astype(np.int64)),
                 pa.array(np.full(len(ids), tokens)), pa.array(sums[1] - sizes * np.log10(total)), pa.array(sums[2])],
                names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    met = _packed(texts, shared, parts).unionByName(rare.drop("n_words"), allowMissingColumns=True)
    # One part in a partition, as rows are large and a task holds those of a partition in batches.
    scored = met.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(
        score, "slice long, ids array<long>, sizes binary, at binary, score binary, base binary, known binary")
    return scored.repartition("slice").sortWithinPartitions("slice").mapInArrow(
        add, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents by a model that leaves out one fold of five."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scores = score_texts(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
