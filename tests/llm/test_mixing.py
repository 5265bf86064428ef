"""Rates that bring domains to their shares."""

import random

import pytest

from logweave.llm.mixing import mix_documents, repeat_by_rate
from logweave.llm.similar import one_of_each_class

WORDS = {"x": "ka ke ki ko ku", "y": "la le li lo lu"}


def test_shares_are_met_and_no_document_is_lost(spark):
    draw = random.Random(2)
    rows = []
    for i in range(300):
        domain = "y" if i % 5 == 0 else "x"
        words = [draw.choice(WORDS[domain].split()) for _ in range(draw.randint(5, 80))]
        if i % 11 == 0:
            words += [draw.choice(WORDS["y"].split()) for _ in words]
        rows.append((i, " ".join(words), domain, 1.0))
    rows += [(1000, None, "x", 1.0), (1001, "", None, 1.0), (1002, "12 34", "other", 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, rate double")
    rates = mix_documents(docs.select("doc_id", "text", "rate"), docs.select("text", "domain"), {"x": 0.5, "y": 0.5}).cache()
    found = rates.collect()
    tokens = [sum(r["rate"] * r["n_tokens"] * r[c] for r in found) for c in ("p_x", "p_y")]
    assert len(found) == len(rows) and min(r["rate"] for r in found) >= 0
    assert tokens[0] == pytest.approx(tokens[1], rel=1e-3)
    repeated = repeat_by_rate(docs, rates)
    assert repeated.columns == docs.columns
    assert repeated.select("doc_id").distinct().count() == len(rows) < repeated.count()


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string, domain string")
    assert mix_documents(none, none, {"x": 1.0, "y": 1.0}).count() == 0


def test_rows_without_an_id_stay(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f"), (1, "a b c d e f")], "doc_id long, text string")
    rates = spark.createDataFrame([(1, 2.0), (None, 3.0)], "doc_id long, rate double")
    assert sorted(str(r["doc_id"]) for r in repeat_by_rate(docs, rates).collect()) == ["1", "1", "None", "None"]
    assert sorted(str(r["doc_id"]) for r in one_of_each_class(docs).collect()) == ["1", "None", "None"]
