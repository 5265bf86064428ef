"""Language-model scores against plain counts, and the trie's probabilities."""

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from logweave.llm.language_model import score_texts
from logweave.llm.ngram_trie import NgramTrie, RisingNumbers, write_numbers, write_trie


def test_rising_numbers(tmp_path):
    values = np.unique(np.random.default_rng(1).integers(0, 50_000, 3_000))
    write_numbers(str(tmp_path / "n"), values)
    wanted = np.arange(51_000)
    assert (RisingNumbers(str(tmp_path / "n")).find(wanted) == np.where(
        np.isin(wanted, values), np.searchsorted(values, wanted), -1)).all()


def test_probabilities_after_any_context_sum_to_one(tmp_path):
    draw = np.random.default_rng(2)
    grams, counts = np.unique(draw.integers(0, 6, (400, 3)) @ [36, 6, 1], return_counts=True)
    grams, counts = grams[::2], counts[::2]
    write_trie(str(tmp_path), np.stack(np.unravel_index(grams, (6, 6, 6))), counts, 6, 0.75)
    chances = 10 ** NgramTrie(str(tmp_path)).log10(np.stack(np.unravel_index(np.arange(216), (6, 6, 6)))).reshape(36, 6)
    assert chances.sum(axis=1) == pytest.approx(1, abs=0.02)


def test_building_a_trie_takes_little_memory(tmp_path):
    keys = np.unique(np.random.default_rng(3).integers(0, 1000 ** 3, 400_000))
    trigrams = np.stack(np.unravel_index(keys, (1000, 1000, 1000))).astype(np.int32)
    counts = np.ones(len(keys), np.int32)
    tracemalloc.start()
    try:
        write_trie(str(tmp_path), trigrams, counts, 1000, 0.75)
        assert tracemalloc.get_traced_memory()[1] < 100 * len(keys)
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("common", [5, 10_000])
def test_counts_and_scores(spark, common):
    draw = random.Random(4)
    vocabulary = [f"W{i}" for i in range(300)]
    rows = [(i, " ".join(draw.choice(vocabulary[:1 + i % 300]) for _ in range(i % 40))) for i in range(200)]
    rows += [(900, None), (901, ""), (902, "unseen unheard"), (901, "w0"), (903, "é É ABC abc")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, score int")
    found = score_texts(docs, F.col("doc_id") % 5 != 1, common).collect()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    texts = [(i, (t or "").translate(lower).split() + [None]) for i, t in rows]
    counts = Counter(w for i, words in texts if i % 5 != 1 for w in words)
    total = sum(counts.values())
    wanted = sorted((i, len(words), sum(counts[w] > 0 for w in words), total, round(sum(
        math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words), 6)) for i, words in texts)
    assert sorted((r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 6)) for r in found) == wanted
    assert all(r["score"] < 0 for r in found)


def test_context_and_unknown_words_score_higher_than_single_counts(spark):
    draw = random.Random(5)
    texts = [" ".join(f"of the n{int(draw.paretovariate(0.7))} and" for _ in range(30)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    held_out = [r for r in score_texts(docs, F.col("doc_id") % 5 != 1).collect() if r["doc_id"] % 5 == 1]
    assert sum(r["score"] for r in held_out) > 0.8 * sum(r["base_score"] for r in held_out)


@pytest.mark.parametrize("part_tokens", [500, 1 << 20])
def test_rare_words_are_known_by_the_words_before_them(spark, part_tokens):
    draw = random.Random(6)
    names = [f"n{i}" for i in range(400)]
    follower = dict(zip(names, draw.sample(names, 400)))
    rows = [(5 * i, " ".join(f"{n} {follower[n]}" for n in draw.sample(names, 40))) for i in range(100)]
    rows += [(1, " ".join(f"{n} {follower[n]}" for n in names)), (6, " ".join(f"{n} {follower[follower[n]]}" for n in names))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r for r in score_texts(docs, F.col("doc_id") % 5 != 1, 50, part_tokens).collect()}
    assert found[1]["base_score"] == pytest.approx(found[6]["base_score"], rel=0.01)
    assert found[1]["score"] > 0.8 * found[6]["score"]


def test_empty_table(spark):
    assert score_texts(spark.createDataFrame([], "doc_id long, text string"), F.lit(True)).count() == 0
