"""The conversation trie against one built turn by turn in plain Python."""

import hashlib
import random
from collections import defaultdict

import pytest

from logweave.llm.conversation_trie import COLUMNS, conversation_trie


def plain_trie(turns: list[tuple], conversations: list[int]) -> list[tuple]:
    said = {c: [] for c in conversations}
    for conversation, _, role, text in sorted(turns, key=lambda r: (r[0] or 0, r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        if conversation is not None:
            said.setdefault(conversation, []).append((role or "", text or ""))
    members = defaultdict(list)
    for conversation in sorted(said):
        for depth in range(len(said[conversation]) + 1):
            members[tuple(said[conversation][:depth])].append(conversation)
    rows = []
    for path, here in members.items():
        below = [p for p in members if p[:len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:-1] == p for q in members if q)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(c) for c in here if len(said[c]) == len(path))
        rows.append((here[0], len(path), members[path[:-1]][0] if path else None, len(here), len(children), len(leaves),
                     saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("few", [1, 4, 1024])
def test_nodes_equal_a_plain_trie(spark, few):
    draw = random.Random(few)
    # Made-up turns of few different texts, so that many conversations begin alike.
    turns = [(c, t, draw.choice(["user", "bot", None, ""]), draw.choice(["é", "ab", "", None, "a,b"]))
             for c in range(60) for t in range(draw.randint(0, 5))]
    turns += [(c, t, "user", "same") for c in range(100, 120) for t in range(6)]
    turns += [(7, None, "user", "first"), (7, 0, "user", "twice"), (7, 0, "user", "twice"), (None, 1, "user", "nobody")]
    docs = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn int, role string, text string, key string")
    every = spark.createDataFrame([(c,) for c in [*range(60), 999, None]], "conv_id long")
    found = conversation_trie(docs, every, few)
    assert found.columns == COLUMNS
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, plain_trie(turns, [*range(60), 999])))


def test_long_conversations_and_empty_tables(spark):
    turns = spark.range(6000).selectExpr("id % 2 AS conv_id", "id DIV 2 AS turn", "'user' AS role", "'again' AS text")
    found = conversation_trie(turns).orderBy("depth").collect()
    assert len(found) == 3001 and found[0]["saved_tokens"] == 15000 and {r["n_leaves"] for r in found} == {1}
    assert conversation_trie(turns.limit(0)).count() == 0
