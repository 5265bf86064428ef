"""Approximate and learned results checked against exact answers and baselines."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from logweave.plans import search
from logweave.sources.files import load_table


def test_distinct_session_estimates_are_within_bounds(spark, medium_tables):
    searches = search.parse_searches(load_table(spark, medium_tables, "search_stream")).kept
    exact = searches.groupBy("keyword").agg(F.count_distinct("session_id").alias("exact"))
    rows = search.distinct_sessions(searches).join(exact, "keyword", "full").collect()
    assert rows
    errors = [abs(r["sessions"] - r["exact"]) / r["exact"] for r in rows]
    assert all(e <= 0.25 for e in errors)
    assert sum(e <= 0.10 for e in errors) >= 0.95 * len(errors)
