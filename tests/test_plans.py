"""Plan checks: built-in expressions only, partitioned windows, pushed filters."""

from __future__ import annotations

import json
import re

import pytest

from dimflow.queries import history_load as HL


def plan_nodes(df) -> list[dict]:
    return json.loads(df._jdf.queryExecution().sparkPlan().toJSON())


def test_load_is_one_shuffle_with_pushed_filters(spark, sf0001):
    df = HL.scd2_catch_up(spark, sf0001)
    nodes = plan_nodes(df)
    windows = [n for n in nodes if n["class"].endswith("WindowExec")]
    assert len(windows) == 3 and all(w.get("partitionSpec") for w in windows)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(to_time,3000-01-01T00:00)" in text
    assert re.search(r"In\(dw_batch_id, \[", text)
    assert len(re.findall(r"Exchange hashpartitioning\(ops_brand_id", text)) == 1
