"""Physical plans: time filters reach the scan, dimensions are broadcast,
no Python runs per row, and the feed is read once."""

from __future__ import annotations

import pytest

from betwatch.plans import activity, quality, volume

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [volume.volume_drop_raw, volume.volume_drop_rollup,
                                 activity.inactive_game, quality.missing_dimensions])
def test_no_python_and_broadcast_dimensions(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


@pytest.mark.parametrize("job", [volume.volume_drop_raw, quality.missing_dimensions])
def test_time_filter_is_pushed_to_the_scan(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(volume.volume_drop_raw(spark, sf001))
    assert "ReadSchema: struct<created_at:timestamp,game_id:string,casino_id:string,bet_size:decimal(18,4)>" in plan
