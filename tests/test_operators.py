"""Operators checked against brute-force versions on small made-up inputs."""

from __future__ import annotations

import random

import pytest

from pyspark.sql import functions as F
from logweave.operators import similarity
from logweave.operators.following import with_next
from logweave.operators.numbering import number_rows
from logweave.operators.ranges import range_lookup
from logweave.plans.clicks import related_terms
from logweave.plans.visits import next_queries

WHITESPACE = " \t\n\x0b\f\r"


def brute_segment(text: str, terms: set[str]) -> list[str]:
    text = text.strip("".join(chr(i) for i in range(33)))
    longest = max((len(t) for t in terms), default=0)
    pieces, i = [], 0
    while i < len(text):
        match = next((text[i:i + n] for n in range(min(longest, len(text) - i), 0, -1)
                      if text[i:i + n] in terms), None)
        if match:
            pieces.append(match)
            i += len(match)
        else:
            if text[i] not in WHITESPACE:
                pieces.append(text[i])
            i += 1
    return pieces


def test_related_terms_by_own_segmenter(spark):
    clicks = spark.createDataFrame([("a-b-a",), ("a-b-a",), ("b-c",), ("d",), ("",)], "query string")
    found = related_terms(clicks, segmenter=lambda: lambda text: text.split("-")).collect()
    assert sorted(map(tuple, found)) == [("a", 1, "b", 2), ("b", 1, "a", 2), ("b", 2, "c", 1), ("c", 1, "b", 1)]


def test_range_lookup_matches_brute_force(spark):
    rng = random.Random(3)
    bounds = sorted(rng.sample(range(0, 2 ** 32), 60))
    ranges = []
    for lo, hi in zip(bounds[0::2], bounds[1::2]):
        ranges.append((lo, hi, f"r{lo}"))
    ranges.append((0, 0, "zero"))
    ranges.append((2 ** 32 - 1, 2 ** 32 - 1, "top"))
    points = [rng.randrange(0, 2 ** 32) for _ in range(500)]
    points += [lo for lo, _, _ in ranges] + [hi for _, hi, _ in ranges] + [None, 2 ** 31]
    pdf = spark.createDataFrame([(i, p) for i, p in enumerate(points)], "id int, p bigint")
    rdf = spark.createDataFrame(ranges, "lo bigint, hi bigint, name string")
    got = {r["id"]: r["name"] for r in range_lookup(pdf, "p", rdf, "lo", "hi", ["name"]).collect()}
    assert len(got) == len(points)
    for i, p in enumerate(points):
        want = next((n for lo, hi, n in ranges if p is not None and lo <= p <= hi), None)
        assert got[i] == want


def test_range_lookup_plan_has_no_nested_loop(spark):
    pdf = spark.createDataFrame([(1, 5)], "id int, p bigint")
    rdf = spark.createDataFrame([(0, 10, "a")], "lo bigint, hi bigint, name string")
    plan = range_lookup(pdf, "p", rdf, "lo", "hi", ["name"])._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_max_before_matches_a_running_maximum(spark):
    from logweave.operators.prefix import max_before
    rng = random.Random(5)
    keys = rng.sample(range(0, 50_000), 700)
    rows = [(k, rng.randint(-100, 100)) for k in keys]
    df = spark.createDataFrame(rows, "k bigint, v int")
    got = {r["k"]: r["m"] for r in max_before(df, "k", "v", "m", block=64).collect()}
    best = None
    for k, v in sorted(rows):
        assert got[k] == best
        best = v if best is None else max(best, v)


@pytest.fixture()
def no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_range_lookup_shuffle_path_with_a_hot_bucket(spark, no_broadcast):
    rng = random.Random(9)
    ranges = [(i * 1000, i * 1000 + 499, f"r{i}") for i in range(200)]
    hot = 5_123
    points = [hot] * 600 + [rng.randrange(0, 200_000) for _ in range(1200)]
    pdf = spark.createDataFrame([(i, p) for i, p in enumerate(points)], "id int, p bigint")
    rdf = spark.createDataFrame(ranges, "lo bigint, hi bigint, name string")
    looked = range_lookup(pdf, "p", rdf, "lo", "hi", ["name"], bucket_bits=10)
    got = {r["id"]: r["name"] for r in looked.collect()}
    assert len(got) == len(points)
    for i, p in enumerate(points):
        want = next((n for lo, hi, n in ranges if lo <= p <= hi), None)
        assert got[i] == want


def test_stop_tokens_shuffle_path(spark, no_broadcast):
    from logweave.plans.words import flag_stop_tokens
    words = spark.createDataFrame([(w,) for w in [",", "a", ",", "b,", "!", "%"] * 50], "word string")
    stop = spark.createDataFrame([(t,) for t in [",", ".", "!", "#", "$", "%"]], "token string")
    flagged = sorted(tuple(r) for r in flag_stop_tokens(words, stop).collect())
    assert flagged == sorted((w, w in {",", "!", "%"}) for w in [",", "a", ",", "b,", "!", "%"] * 50)
    assert sum(1 for _, s in flagged if s) == 200


def test_rows_are_numbered_in_order(spark):
    rng = random.Random(5)
    values = [rng.choice([None, *"abcdefgh"]) for _ in range(3000)]
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v string, i int").repartition(7)
    found = sorted((r["number"], r["v"], r["i"]) for r in number_rows(df, ["v", "i"]).collect())
    wanted = sorted(((v or "", i) for i, v in enumerate(values)))
    assert [r[0] for r in found] == list(range(3000)) and [(v or "", i) for _, v, i in found] == wanted
    assert number_rows(df.limit(0), ["v"]).count() == 0


def test_next_values_match_brute_force(spark):
    rng = random.Random(8)
    rows = [(rng.choice([None, "a", "b", ""]), rng.choice([None, 1]), rng.randrange(90_000), i, rng.choice([None, None, i])) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, l int, s long, i int, v int").withColumn("t", F.timestamp_seconds("s"))
    found = {r["i"]: r["next"] for r in with_next(df, ["k", "l"], ["t", "i"], F.col("v"), "next").collect()}
    for k, l, s, i, _ in rows:
        later = sorted((r[2], r[3]) for r in rows if r[:2] == (k, l) and (r[2], r[3]) > (s, i) and r[4] is not None)
        assert found[i] == (later[0][1] if later else None)


def test_repeated_clicks_are_no_moves(spark):
    clicks = [("u", 0, "a"), ("u", 0, "a"), ("u", 0, "b"), ("u", 5, "b"), ("u", 5, "b"), ("u", 3700, "c"), (None, 3590, "a"), (None, 3610, "b")]
    df = spark.createDataFrame(clicks, "user_id string, s long, query string").withColumn("time", F.timestamp_seconds("s"))
    assert [tuple(r) for r in next_queries(df).collect()] == [("a", 1, "b", 2)]


@pytest.mark.parametrize("users_per_group, items", [(7, 700), (1000, 700), (7, 2100), (1000, 2100)])
def test_similar_items_match_brute_force(spark, users_per_group, items):
    rng = random.Random(users_per_group)
    rows = [(f"u{u}", f"m{m}", rng.choice([0.0, 1.0, 2.0, 5.0])) for u in range(40) for m in range(items) if rng.random() < 0.02 or u == 0]
    rows += [("u1", None, 1.0), (None, "m1", 3.0), ("u2", "m1", None)]
    found = similarity.similar_items(spark.createDataFrame(rows, "u string, m string, r double"), "u", "m", "r", 4,
                                     users_per_group=users_per_group)
    got = {}
    for r in sorted(found.collect(), key=lambda r: (r["item"], r["rank"])):
        got.setdefault(r["item"], []).append((r["other"], r["similarity"]))
    vectors = {}
    for u, m, r in rows[:-3]:
        vectors.setdefault(m, {})[u] = r
    norms = {m: sum(r * r for r in v.values()) for m, v in vectors.items()}
    for m in rng.sample(sorted(vectors), 60):
        pairs = [(-int(sum(r * vectors[o][u] for u, r in vectors[m].items() if u in vectors[o]) / (norms[m] * norms[o]) ** 0.5 * 1e6 + 0.5), o)
                 for o in vectors if o != m and norms[m] and norms[o] and vectors[m].keys() & vectors[o].keys()]
        assert got.get(m, []) == [(o, -s / 1e6) for s, o in sorted(pairs)[:4]]


def test_products_of_one_group_are_not_shuffled(spark):
    ratings = spark.createDataFrame([("u", "a", 1.0), ("u", "b", 2.0)], "u string, m string, r double")
    for users_per_group, steps in ((1, 2), (2, 1)):
        found = similarity.similar_items(ratings, "u", "m", "r", users_per_group=users_per_group)
        assert found._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == steps
        assert sorted(map(tuple, found.collect())) == [("a", 1, "b", 1.0), ("b", 1, "a", 1.0)]
