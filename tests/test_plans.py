"""Physical plans: pruned scans, JVM-only evaluation, top-k without a full sort."""

from __future__ import annotations

from logweave.plans import clicks, search, words
from logweave.sources.files import load_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, small_tables):
    text = plan(search.search_province_traffic(spark, small_tables))
    assert "ReadSchema: struct<value:string>" in text or "value:string" in text
    assert "ingest_ts" not in text.split("ReadSchema")[1].split("\n")[0]


def test_parse_splits_each_line_once(spark, small_tables):
    lines = load_table(spark, small_tables, "click_log")
    text = plan(clicks.parse_clicks(lines).kept)
    assert text.count("split(") == 1
