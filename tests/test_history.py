"""Backtests and replays agree with the detectors evaluated tick by tick."""

from __future__ import annotations

import tempfile
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from betwatch.config import VolumeRule
from betwatch.operators.feed import bet_feed
from betwatch.operators.rollups import minute_rollup
from betwatch.operators.volume import volume_alert, volume_counts_rollup, volume_windows
from betwatch.plans import history, volume
from builders import casinos_df, currencies_df, empty_bets, games_df, names_df, spread, ts, write_tables

START = ts("2024-01-28T00:00:00")
DIP = (ts("2024-01-29T10:00:00"), ts("2024-01-29T12:00:00"))


@pytest.fixture(scope="module")
def folder(spark):
    # Made-up feed: two busy slot games over two days, one of which goes
    # nearly silent for two hours, plus late arrivals on the other.
    steady = spread(spark, "steady", 6000, START, START + timedelta(days=2), prefix="s")
    before = spread(spark, "dipper", 4600, START, DIP[0], prefix="d1")
    during = spread(spark, "dipper", 5, DIP[0], DIP[1], prefix="d2")
    after = spread(spark, "dipper", 1200, DIP[1], START + timedelta(days=2), prefix="d3")
    late = F.when(F.col("bet_id").endswith("7"), F.col("created_at") + F.expr("INTERVAL 20 MINUTES")).otherwise(
        F.col("synced_at"))
    slots = steady.withColumn("synced_at", late).unionByName(before).unionByName(during).unionByName(after)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return write_tables(
        path, slot_actions=slots, live_bets=empty_bets(spark), casinos=casinos_df(spark),
        currencies=currencies_df(spark), games=games_df(spark, ["steady", "dipper"]),
        game_names=names_df(spark, [("dipper", "Dipper")]),
    )


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_backtest_breaches_equal_the_raw_detector(spark, folder):
    start, end = ts("2024-01-29T09:00:00"), ts("2024-01-29T13:00:00")
    bt = history.volume_backtest(spark, folder, start, end).where("breach").cache()
    assert bt.count() > 0
    for k in range(0, 17, 4):
        tick = start + timedelta(minutes=15 * k)
        got = _rows(bt.where(F.col("tick_end") == F.lit(tick)), ["game_type", "game_id", "pct_of_baseline"])
        want = _rows(volume.volume_drop_raw(spark, folder, tick + timedelta(minutes=2)),
                     ["game_type", "game_id", "pct_of_baseline"])
        assert got == want, tick


def test_replay_fires_after_an_hour_and_resolves(spark, folder):
    out = history.volume_alert_replay(spark, folder, ts("2024-01-29T06:00:00"), ts("2024-01-29T18:00:00")).collect()
    dipper = [r for r in out if r.game_id == "dipper"]
    assert len(dipper) == 1
    r = dipper[0]
    assert r.fired_at - r.first_breach == timedelta(hours=1)
    assert r.resolved_at is not None and r.resolved_at > r.fired_at
    assert r.min_pct == 0.0 or r.min_pct < 25


def test_arrival_replay_equals_the_rollup_detector_on_arrived_rows(spark, folder):
    start, end = ts("2024-01-29T09:30:00"), ts("2024-01-29T13:00:00")
    got = history.volume_arrival_replay(spark, folder, start, end).cache()
    assert got.count() > 0
    feed = bet_feed(spark.read.parquet(f"{folder}/slot_actions.parquet"), empty_bets(spark))
    rule = VolumeRule()
    for k in range(0, 42, 5):
        tick = start + timedelta(minutes=5 * k)
        seen = feed.where(F.col("synced_at") <= F.lit(tick))
        w = volume_windows(tick, rule)
        counts = volume_counts_rollup(minute_rollup(seen.where(w.span.contains("created_at"))), casinos_df(spark), w)
        want = _rows(volume_alert(counts, names_df(spark, [("dipper", "Dipper")]), rule, limit=0),
                     ["game_type", "game_id", "pct_of_baseline"])
        have = _rows(got.where(F.col("tick") == F.lit(tick)), ["game_type", "game_id", "pct_of_baseline"])
        assert have == want, tick


def test_stream_monitor_equals_the_arrival_replay(spark, folder):
    import tempfile

    from betwatch.streaming import volume_monitor as V
    from betwatch.streaming.sources import table_stream, tagged_feeds
    from betwatch.sources.tables import BET_SCHEMA

    # Lay the feed out as three files in arrival order.
    home = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed = spark.read.parquet(f"{folder}/slot_actions.parquet")
    cuts = [ts("2024-01-29T10:30:00"), ts("2024-01-29T12:10:00")]
    parts = [feed.where(F.col("synced_at") < F.lit(cuts[0])),
             feed.where((F.col("synced_at") >= F.lit(cuts[0])) & (F.col("synced_at") < F.lit(cuts[1]))),
             feed.where(F.col("synced_at") >= F.lit(cuts[1]))]
    for i, p in enumerate(parts):
        p.coalesce(1).write.parquet(f"{home}/src/part{i}")
    slots = table_stream(spark, f"{home}/src/*", BET_SCHEMA, max_files_per_trigger=1)
    stream = tagged_feeds(slots, slots.where(F.lit(False)))
    start, end = ts("2024-01-29T09:30:00"), ts("2024-01-29T13:00:00")
    first, stop = int(start.timestamp()) // 300, int(end.timestamp()) // 300
    V.stream_volume_monitor(stream, casinos_df(spark), names_df(spark, [("dipper", "Dipper")]), f"{home}/mon",
                            first, stop, feeds=["slot"]).awaitTermination()
    got = _rows(V.read_results(spark, f"{home}/mon"), ["tick", "game_type", "game_id", "pct_of_baseline"])
    want = _rows(history.volume_arrival_replay(spark, folder, start, end),
                 ["tick", "game_type", "game_id", "pct_of_baseline"])
    assert got == want and len(got) > 0
    assert spark.read.parquet(f"{home}/mon/out").select("batch").distinct().count() >= 2


def test_stream_monitor_waits_for_the_feed_that_is_read_later(spark, folder):
    import tempfile

    from betwatch.sources.tables import BET_SCHEMA
    from betwatch.streaming import volume_monitor as V
    from betwatch.streaming.sources import table_stream, tagged_feeds

    # The live feed is a copy of the slot feed with ids of its own, and starts to be read one file later.
    home = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    slots = spark.read.parquet(f"{folder}/slot_actions.parquet")
    live = slots.withColumn("game_id", F.concat(F.lit("live_"), "game_id"))
    cut = F.lit(ts("2024-01-29T12:10:00"))
    early, late = F.col("synced_at") < cut, F.col("synced_at") >= cut
    for name, parts in {"slots": [slots.where(early), slots.where(late)],
                        "live": [live.limit(0), live.where(early), live.where(late)]}.items():
        for i, part in enumerate(parts):
            part.coalesce(1).write.parquet(f"{home}/{name}/part{i}")
    tables = {"slot_actions": slots, "live_bets": live, "casinos": casinos_df(spark),
              "game_names": names_df(spark, [("dipper", "Dipper")])}
    both = write_tables(f"{home}/tables", **tables)
    stream = tagged_feeds(*[table_stream(spark, f"{home}/{n}/*", BET_SCHEMA, max_files_per_trigger=1)
                            for n in ("slots", "live")])
    start, end = ts("2024-01-29T11:30:00"), ts("2024-01-29T13:00:00")
    first, stop = int(start.timestamp()) // 300, int(end.timestamp()) // 300
    args = tables["casinos"], tables["game_names"], f"{home}/monitor", first, stop
    V.stream_volume_monitor(stream, *args).awaitTermination()
    cols = ["tick", "game_type", "game_id", "pct_of_baseline"]
    got = V.read_results(spark, f"{home}/monitor").unionByName(V.open_ticks(spark, *args))
    want = _rows(history.volume_arrival_replay(spark, both, start, end), cols)
    assert _rows(got, cols) == want and {r[1] for r in want} >= {"slot", "live"}


def test_a_silent_feed_holds_ticks_back_for_a_limited_time():
    from datetime import timedelta

    from betwatch.streaming.progress import read_by_all

    hour = 3_600_000_000
    both = ["slot", "live"]
    assert read_by_all({}, both) is None and read_by_all({"slot": 5 * hour}, both) is None
    assert read_by_all({"slot": 5 * hour, "live": hour}, both) == hour
    assert read_by_all({"slot": 5 * hour, "live": hour}, both, timedelta(hours=1)) == 4 * hour
    assert read_by_all({"slot": 5 * hour}, both, timedelta(hours=1)) == 4 * hour
