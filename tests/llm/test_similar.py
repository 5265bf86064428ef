"""Similar documents against comparing all pairs."""

import random

import pytest

from logweave.llm.components import component_roots
from logweave.llm.similar import one_of_each_class, prefix_length, similar_classes


def ngrams(text: str | None) -> set:
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def made_up_texts() -> dict:
    draw = random.Random(9)
    texts: dict = {}
    for group in range(12):
        base = [f"w{draw.randint(0, 5000)}" for _ in range(150)]
        for copy in range(2 + 4 * (group % 4)):
            words = list(base)
            for _ in range(draw.randint(0, 5)):
                words[draw.randrange(150)] = f"new{draw.random()}"
            texts[len(texts) * 7 % 1009] = " ".join(words)
    return texts | {2000: None, 2001: "", 2002: " \n", 2003: "two words", 2004: "two words", 2005: "one", 2006: texts[0]}


def test_classes_and_links_equal_all_pairs(spark):
    texts = made_up_texts()
    sets = {i: ngrams(t) for i, t in texts.items()}
    near = {(a, b) for a in texts for b in texts if a != b and sets[a] and sets[b]
            and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8}
    root = {i: i for i in texts}
    for _ in texts:
        for a, b in near:
            root[a] = root[b] = min(root[a], root[b])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for block in (512, 4):
        found = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in similar_classes(docs, block=block).collect()}
        assert found == {i: (root[i], sum(a == i for a, _ in near)) for i in texts}
    assert {r["doc_id"] for r in one_of_each_class(docs).collect()} == set(root.values())


def test_prefixes_are_as_long_as_recall_allows():
    length = prefix_length(0.8, 12, 0.99)
    assert 1 - (1 - 0.8 ** length) ** 12 >= 0.99 > 1 - (1 - 0.8 ** (length + 1)) ** 12


def test_components_of_chains_loops_and_repeats(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 100), (60, 50), (50, 60), (61, 60)]
    roots = {r["a"]: r["b"] for r in component_roots(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert roots == {i: 0 for i in range(1, 41)} | {60: 50, 61: 50}


def test_empty_table(spark):
    assert similar_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_recall_out_of_reach_is_an_error():
    with pytest.raises(ValueError):
        prefix_length(0.2, 20, 0.999)
