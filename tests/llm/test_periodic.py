"""Periodic runs against a brute-force search, and what collapsing leaves."""

import random

import numpy as np
import pytest

from logweave.llm.periodic import collapse_runs, find_runs, recurring_stretches


def plain_runs(words: list, shortest: int) -> list[tuple[int, int, int]]:
    size, found = len(words), []
    for period in range(1, size // 2 + 1):
        at = 0
        while at + period < size:
            end = at
            while end + period < size and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            smaller = any(all(words[at + k] == words[at + k + p] for k in range(length - p)) for p in range(1, period))
            if end > at and length >= max(shortest, 2 * period) and not smaller:
                found.append((at, length, period))
            at = max(end, at + 1) if end == at else end + 1
    return sorted(found)


@pytest.mark.parametrize("shortest", [2, 5, 12])
def test_runs_equal_a_brute_force_search(shortest):
    draw = random.Random(shortest)
    for _ in range(500):
        size = draw.randint(0, 60)
        words = [draw.randrange(draw.randint(1, 4)) for _ in range(size)]
        if size and draw.random() < 0.5:
            start = draw.randrange(size)
            period = 1 + (size - start) // draw.randint(3, 10)
            words = [words[i] if i < start else words[start + (i - start) % period] for i in range(size)]
        numbers = np.array(words, np.uint64)
        wanted = plain_runs(words, shortest)
        assert sorted(map(tuple, find_runs(numbers, shortest).tolist())) == wanted
        parts = [find_runs(numbers[p], shortest) + [p[0], 0, 0] for p in recurring_stretches(numbers, np.zeros(size), shortest)]
        assert sorted(tuple(r) for part in parts for r in part.tolist()) == wanted


def test_collapsed_texts(spark):
    rows = [(1, "so  " + "ab c\t" * 7 + "end"), (2, None), (3, ""), (4, "plain  text"), (4, "a " * 12), (5, "a " * 11),
            (6, " ".join(f"w{i % 2500}" for i in range(9000)))]
    docs = spark.createDataFrame([(*r, "old") for r in rows], "doc_id long, text string, runs string")
    found = sorted(((r["doc_id"], r["text"], [tuple(x) for x in r["runs"]]) for r in collapse_runs(docs).collect()), key=str)
    assert found == [(1, "so  ab c\tend", [(1, 14, 2)]), (2, None, []), (3, "", []), (4, "a ", [(0, 12, 1)]), (4, "plain  text", []),
                     (5, "a " * 11, []), (6, " ".join(f"w{i}" for i in range(2500)) + " ", [(0, 9000, 2500)])]
    assert collapse_runs(docs.limit(0)).count() == 0
