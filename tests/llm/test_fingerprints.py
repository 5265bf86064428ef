"""Fingerprints against exact similarity, and the order of documents."""

import hashlib
import random

import numpy as np
import pytest

from logweave.llm.fingerprints import Sampler, compare_with_next


def test_agreement_is_the_generalised_jaccard_similarity():
    draw = np.random.default_rng(4)
    terms = draw.integers(0, 1 << 63, 300).astype(np.uint64)
    a, b = draw.integers(0, 9, 300), draw.integers(0, 9, 300)
    sampler = Sampler(samples=4000)
    one, other = (sampler.sample(terms[w > 0], w[w > 0]) for w in (a, b))
    assert (one == other).mean() == pytest.approx(np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.03)


def test_edited_texts_and_neighbours_across_parts(spark):
    draw = random.Random(8)
    texts = {i * i: " ".join(draw.choice("abcdé") * 3 for _ in range(draw.randint(0, 50))) for i in range(60)}
    texts |= {5000: None, 5001: "", 5002: "word", 5003: "same text here", 5004: "same text here", 5005: "long " * 20000}
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, part int")
    found = {r["doc_id"]: r for r in compare_with_next(docs, rows_per_part=7).collect()}
    order = sorted(texts, reverse=True)
    assert sorted(found) == sorted(texts)
    for i, following in zip(order, order[1:] + order[:1]):
        own, other = texts[i] or "", texts[following] or ""
        half = len(own) // 2
        assert found[i]["edited_sha256"] == hashlib.sha256((own[:len(own) - half] + other[:half]).encode()).hexdigest()
        assert found[i]["n_chars"] == len(own)
    assert found[5004]["near_next"] == 1.0 and found[5004]["fingerprint"] == found[5003]["fingerprint"]


def test_one_row_and_none(spark):
    docs = spark.createDataFrame([(3, "only one text")], "doc_id long, text string")
    assert compare_with_next(docs).first()["near_next"] == 1.0
    assert compare_with_next(docs.limit(0)).count() == 0
