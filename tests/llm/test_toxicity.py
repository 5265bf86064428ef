"""The toxicity classifier on made-up sentences."""

import random

import pyarrow as pa

from logweave.llm.toxicity import _columns, _terms, fit_toxicity, score_toxicity


def labelled(spark):
    """Made-up sentences; the insulting ones mention one group more often than the others do."""
    draw = random.Random(1)
    rows = []
    for i in range(600):
        words = [draw.choice("alpha beta gamma delta epsilon zeta eta theta".split()) for _ in range(12)]
        toxic = i % 4 == 0
        if toxic:
            words[3] = draw.choice(("dolt", "blockhead"))
        if draw.random() < (0.8 if toxic else 0.1):
            words[7] = "muslims"
        rows.append((i, " ".join(words), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_finds_insults_and_spares_groups(spark):
    table = labelled(spark)
    labels = table.select("doc_id", "toxic").union(spark.createDataFrame([(9999, 1), (1, None)], "doc_id long, toxic int"))
    model = fit_toxicity(table.select("doc_id", "text"), labels)
    biased = fit_toxicity(table.select("doc_id", "text"), labels, swap_penalty=0.0)
    texts = [(0, "alpha dolt beta"), (1, "alpha beta gamma"), (2, "alpha muslims beta"), (3, None), (4, ""), (5, "x " * 9000)]
    cases = spark.createDataFrame([(i, t, 5.0) for i, t in texts], "doc_id long, text string, toxicity double")
    scores = {r["doc_id"]: r["toxicity"] for r in score_toxicity(cases, model).collect()}
    before = {r["doc_id"]: r["toxicity"] for r in score_toxicity(cases, biased).collect()}
    assert scores[0] > 0.5 > max(scores[i] for i in range(1, 6))
    assert scores[2] < before[2] and scores[2] - scores[1] < 0.1
    assert scores[3] == scores[4]


def test_terms_weigh_anew_when_repeated():
    text = pa.array(["dolt", "dolt dolt dolt dolt"])
    known = _terms(pa.array(["dolt"]))[1]
    assert [x.tolist() for x in _columns(text, known)] == [[0, 1, 1, 1], [0, 0, 1, 2]]


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "alpha")], "doc_id long, text string")
    model = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert score_toxicity(docs, model).first()["toxicity"] == 0.5
    assert score_toxicity(docs.limit(0), model).count() == 0
