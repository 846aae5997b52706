"""The replay of all rules against evaluating them one tick at a time."""

from __future__ import annotations

import shutil
from collections import defaultdict
from datetime import timedelta

import pytest
from builders import ts

from betwatch.config import VolumeRule
from betwatch.operators.feed import bet_feed
from betwatch.operators.rollups import minute_rollup
from betwatch.operators.volume import volume_counts_rollup, volume_windows, with_platform_total
from betwatch.plans import history, replay
from betwatch.sources.tables import PEAK_FEEDS, Tables

TICKS = ["2025-06-09 00:10:00", "2025-06-09 11:25:00", "2025-06-09 12:00:00", "2025-06-09 15:55:00"]


@pytest.fixture(scope="module")
def busy(sf001, tmp_path_factory):
    """The recorded busy period as a folder of its own, where it is the feed."""
    folder = tmp_path_factory.mktemp("busy")
    for name in ("casinos", "currencies", "games", "game_names", "alert_rules"):
        shutil.copy(f"{sf001}/{name}.parquet", folder)
    for name, stored in PEAK_FEEDS.items():
        shutil.copy(f"{sf001}/{stored}.parquet", folder / f"{name}.parquet")
    return str(folder)


def by_tick(rows):
    found = defaultdict(list)
    for r in rows:
        found[r.rule_name, r.eval_ts.isoformat(" ")].append((tuple(sorted(r.labels.items())), r.value))
    return {key: sorted(values) for key, values in found.items()}


def test_later_end_changes_no_earlier_state(spark, sf0001):
    end = ts("2025-06-09 11:00:00")
    changes = lambda until: {
        (r.rule_name, str(sorted(r.labels.items())), r.eval_ts, r.prev_state, r.state, r.value, r.summary)
        for r in replay.monitoring_replay(spark, sf0001, "2025-06-09T09:00:00", until).collect()
    }
    short, long = changes(end), changes(end + timedelta(hours=2))
    assert short and short == {c for c in long if c[2] < end.replace(tzinfo=None)}
    assert len(long) > len(short)


def test_volume_replay_starts_with_the_alert_at_its_first_ticks(spark, busy):
    """Also off the five-minute grid, the first ticks see the whole baseline."""
    t, rule = Tables(spark, busy), VolumeRule()
    for start in (ts("2025-06-09 12:00:00"), ts("2025-06-09 12:02:00")):
        first, last = history._tick_bounds(history._raw(t), start, start + timedelta(minutes=10))
        counts = history.distinct_quarter_counts(history._monitored(t, start, start + timedelta(minutes=10)))
        scored = history.volume_tick_scores(counts, first, last, rule).collect()
        for k in (0, 1):
            windows = volume_windows(start + timedelta(minutes=5 * k))
            rollup = minute_rollup(bet_feed(t.slot_actions, t.live_bets))
            exact = with_platform_total(volume_counts_rollup(rollup, t.casinos, windows)).where("cur_bets > 0 or base_bets > 0")
            assert {(r.game_type, r.game_id, r.cur_bets, r.base_bets) for r in scored if r.k == k} == {
                (r.game_type, r.game_id, r.cur_bets, r.base_bets) for r in exact.collect()}
