"""Repeated passages against a plain search for equal windows."""

import random
import re

from logweave.llm.repeats import remove_repeated_passages

SCHEMA = "doc_id long, text string, n_words long"


def plain(texts: dict, window: int) -> dict:
    words = {i: re.findall(r"[^\x20\t-\r]+", t or "") for i, t in texts.items()}
    first: dict = {}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][k:k + window]), i)
    kept = {}
    for i, own in words.items():
        gone = {j for k in range(len(own) - window + 1) if first[tuple(own[k:k + window])] < i for j in range(k, k + window)}
        kept[i] = [w for j, w in enumerate(own) if j not in gone], len(own), len(gone)
    return kept


def test_equals_plain_search(spark):
    draw = random.Random(5)
    passage = " ".join(f"p{i}" for i in range(30))
    texts: dict = {}
    for i in range(120):
        own = [draw.choice("abcdefgh") + draw.choice("xyz") for _ in range(draw.randint(0, 60))]
        at = draw.randint(0, len(own))
        texts[i * 3] = draw.choice(" \n") + draw.choice((" ", "\n", "\t ")).join(own[:at] + [passage] * (i % 3) + own[at:])
    texts |= {1: None, 2: "", 4: texts[3], 5: texts[3], 7: "é ü " * 40, 8: "é ü " * 40}
    found = remove_repeated_passages(spark.createDataFrame([(i, t, 0) for i, t in texts.items()], SCHEMA), 8, 3).collect()
    wanted = plain(texts, 8)
    assert len(found) == len(texts) and sum(r["n_removed"] for r in found) > 1000
    for row in found:
        words, count, gone = wanted[row["doc_id"]]
        assert ((row["text"] or "").split(), row["n_words"], row["n_removed"]) == (words, count, gone)
        if not gone:
            assert row["text"] == texts[row["doc_id"]]


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
