"""Detectors reading a stored minute rollup agree with those building it."""

from __future__ import annotations

import tempfile
from datetime import timedelta

from betwatch.plans import activity, rollups, volume
from builders import casinos_df, empty_bets, names_df, spread, ts, write_tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_detectors_on_the_stored_rollup(spark, sf001):
    rollups.minute_rollup(spark, sf001)
    path = rollups.rollup_path(spark, "minute_rollup", sf001)
    assert _rows(volume.volume_ratio_report(spark, sf001, rollup_path=path)) == _rows(
        volume.volume_ratio_report(spark, sf001))
    assert _rows(volume.volume_drop_rollup(spark, sf001, as_of="2025-06-09T12:02:00", rollup_path=path)) == _rows(
        volume.volume_drop_rollup(spark, sf001, as_of="2025-06-09T12:02:00"))
    assert _rows(activity.inactive_game(spark, sf001, rollup_path=path)) == _rows(activity.inactive_game(spark, sf001))


def test_stored_rollup_read_prunes_days(spark, sf001):
    rollups.minute_rollup(spark, sf001)
    path = rollups.rollup_path(spark, "minute_rollup", sf001)
    plan = volume.volume_drop_rollup(spark, sf001, rollup_path=path)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan


def test_volume_alert_reads_no_raw_rows_and_follows_the_feeds(spark):
    # Made-up feed: a steady game that sends nothing in the last quarter hour.
    start, quarter = ts("2024-01-28T00:00:00"), ts("2024-01-29T11:45:00")
    steady = spread(spark, "steady", 6000, start, quarter)
    folder = write_tables(tempfile.mkdtemp(prefix="run-", dir="/tmp"), slot_actions=steady, live_bets=empty_bets(spark),
                          casinos=casinos_df(spark), game_names=names_df(spark))
    as_of = quarter + timedelta(minutes=17)
    alert = volume.volume_drop_rollup(spark, folder, as_of)
    assert not any("slot_actions" in f or "live_bets" in f for f in alert.inputFiles())
    assert _rows(alert.select("game_type", "pct_of_baseline")) == [("all", 0.0), ("slot", 0.0)]
    assert _rows(volume.volume_drop_rollup(spark, folder, as_of)) == _rows(alert)

    back = steady.unionByName(spread(spark, "steady", 40, quarter, as_of - timedelta(minutes=2), prefix="back"))
    write_tables(folder, slot_actions=back)
    assert volume.volume_drop_rollup(spark, folder, as_of).isEmpty()


def test_inactive_game_on_both_rollups(spark, sf001):
    rollups.minute_rollup(spark, sf001)
    rollups.daily_rollup(spark, sf001)
    minute = rollups.rollup_path(spark, "minute_rollup", sf001)
    daily = rollups.rollup_path(spark, "daily_rollup", sf001)
    got = _rows(activity.inactive_game(spark, sf001, rollup_path=minute, daily_path=daily))
    assert got == _rows(activity.inactive_game(spark, sf001))
