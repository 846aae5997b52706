"""Volume-drop rule at its boundaries, on raw rows and on the minute rollup."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from betwatch.config import VolumeRule
from betwatch.operators.feed import bet_feed
from betwatch.operators.rollups import minute_rollup, minute_rollup_sketch
from betwatch.operators.volume import (
    volume_alert,
    volume_counts_raw,
    volume_counts_rollup,
    volume_counts_sketch,
    volume_windows,
)
from builders import bet, bets_df, casinos_df, empty_bets, names_df, spread, ts

AS_OF = ts("2024-01-29T12:02:00")

# (game, baseline bets, current bets); the excluded studio counts in the total only.
CASES = [
    ("steady", 9600, 100),
    ("dead", 9600, 0),
    ("edge", 9600, 25),
    ("low", 9600, 24),
    ("gate_in", 2400, 0),
    ("gate_out", 2399, 0),
    ("tie", 38400, 25),
    ("studio", 9600, 0),
]
EXPECTED = {
    ("slot", "dead"): ("25", 0.0),
    ("slot", "low"): ("25", 24.0),
    ("slot", "gate_in"): ("25", 0.0),
    ("slot", "tie"): ("25", 6.2),
    ("all", "ALL_GAMES"): ("50", 18.3),
}


@pytest.fixture(scope="module")
def golden(spark):
    w = volume_windows(AS_OF)
    parts = []
    for game, base, cur in CASES:
        parts.append(spread(spark, game, base, w.baseline.start, w.baseline.end, prefix=f"{game}-b"))
        if cur:
            parts.append(spread(spark, game, cur, w.current.start, w.current.end, prefix=f"{game}-c"))
    # Rows that must change nothing: on the excluded bounds, from a test casino, zero stakes.
    noise = bets_df(spark, [
        bet("n1", "2024-01-29T10:45:00", "dead"),
        bet("n2", "2024-01-29T12:00:00", "dead"),
        bet("n3", "2024-01-29T11:50:00", "dead", casino="wl_test"),
        bet("n4", "2024-01-29T11:50:00", "dead", bet_size=0),
    ])
    slots = parts[0]
    for p in parts[1:]:
        slots = slots.unionByName(p)
    slots = slots.unionByName(noise).cache()
    return slots


def _result(df):
    return {(r.game_type, r.game_id): (r.threshold_pct, r.pct_of_baseline) for r in df.collect()}


def test_raw_rule_at_its_boundaries(spark, golden):
    rule = VolumeRule(excluded_games=("studio",))
    feed = bet_feed(golden, empty_bets(spark))
    counts = volume_counts_raw(feed, casinos_df(spark), volume_windows(AS_OF, rule))
    assert _result(volume_alert(counts, names_df(spark), rule)) == EXPECTED


def test_rollup_rule_matches_on_unique_rows(spark, golden):
    rule = VolumeRule(excluded_games=("studio",))
    feed = bet_feed(golden, empty_bets(spark))
    w = volume_windows(AS_OF, rule)
    counts = volume_counts_rollup(minute_rollup(feed), casinos_df(spark), w)
    assert _result(volume_alert(counts, names_df(spark), rule)) == EXPECTED


def test_sketch_rule_matches_exact_counts_at_this_size(spark, golden):
    rule = VolumeRule(excluded_games=("studio",))
    feed = bet_feed(golden, empty_bets(spark))
    w = volume_windows(AS_OF, rule)
    counts = volume_counts_sketch(minute_rollup_sketch(feed), casinos_df(spark), w)
    assert _result(volume_alert(counts, names_df(spark), rule)) == EXPECTED


def test_reinserted_bet_counts_twice_raw_but_once_in_rollup(spark, golden):
    rule = VolumeRule(excluded_games=("studio",))
    w = volume_windows(AS_OF, rule)
    again = golden.where(F.col("bet_id") == "low-c-0").withColumn("version", F.lit(2).cast("long"))
    feed = bet_feed(golden.unionByName(again), empty_bets(spark))
    raw = _result(volume_alert(volume_counts_raw(feed, casinos_df(spark), w), names_df(spark), rule))
    rolled = _result(volume_alert(volume_counts_rollup(minute_rollup(feed), casinos_df(spark), w),
                                  names_df(spark), rule))
    assert ("slot", "low") not in raw
    assert rolled[("slot", "low")] == ("25", 24.0)


def test_name_lookup_falls_back_to_id(spark):
    w = volume_windows(AS_OF)
    slots = spread(spark, "named", 2400, w.baseline.start, w.baseline.end).unionByName(
        spread(spark, "plain", 2400, w.baseline.start, w.baseline.end))
    counts = volume_counts_raw(bet_feed(slots, empty_bets(spark)), casinos_df(spark), w)
    out = volume_alert(counts, names_df(spark, [("named", "Named Game")]), VolumeRule())
    names = {r.game_id: r.game_name for r in out.collect()}
    assert names == {"named": "Named Game", "plain": "plain", "ALL_GAMES": "All games (platform total)"}


def test_windows_follow_lag_and_alignment():
    w = volume_windows(ts("2024-01-29T12:02:00"))
    assert (w.current.start, w.current.end) == (ts("2024-01-29T11:45:00"), ts("2024-01-29T12:00:00"))
    assert (w.baseline.start, w.baseline.end) == (ts("2024-01-28T10:45:00"), ts("2024-01-29T10:45:00"))
    w = volume_windows(ts("2024-01-29T12:01:59"))
    assert w.current.end == ts("2024-01-29T11:45:00")
    assert w.baseline.end - w.baseline.start == timedelta(hours=24)


def test_merged_sketches_count_each_bet_once(spark, golden):
    from betwatch.operators.rollups import merge_partial_sketches

    feed = bet_feed(golden, empty_bets(spark))
    half = minute_rollup_sketch(feed.where(F.col("bet_id") < "m"))
    rest = minute_rollup_sketch(feed.where(F.col("bet_id") >= "m"))
    merged = merge_partial_sketches(half.unionByName(rest).unionByName(rest), ["game_type", "game_id"])
    exact = minute_rollup(feed).groupBy("game_type", "game_id").agg(F.sum("bets").alias("bets"))
    assert sorted((r.game_id, r.bets) for r in merged.collect()) == sorted((r.game_id, r.bets) for r in exact.collect())
