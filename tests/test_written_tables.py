"""Tables that jobs write belong to one source, and a rerun replaces them."""

from __future__ import annotations

import pytest
from betwatch.plans import health, history, quality, rollups


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("job", [ rollups.daily_rollup])
def test_another_source_leaves_a_table_alone(spark, sf001, sf0001, job):
    first = rows(job(spark, sf0001))
    job(spark, sf001).count()
    assert rows(job(spark, sf0001)) == first


NAMES = [
    "bet_volume_drop", "game_rtp_spike", "inactive_game", "null_casino", "null_country",
    "null_game", "null_currency", "null_player", "null_eur_conversion",
]


@pytest.mark.parametrize(
    "job", [history.volume_backtest, quality.missing_rate_history, health.rollup_reconciliation, history.rtp_backtest]
)
def test_each_bound_defaults_by_itself(spark, sf0001, job):
    whole, start, end = (rows(job(spark, sf0001, **x)) for x in ({}, {"start": "2025-06-08"}, {"end": "2025-06-04"}))
    assert whole != start != end != whole
