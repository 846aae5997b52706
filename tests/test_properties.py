"""Properties over generated feeds: counting modes, merges and laws."""

from __future__ import annotations

from datetime import timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from betwatch.config import VolumeRule
from betwatch.operators.feed import bet_feed
from betwatch.operators.rollups import merge_partial_rollup, minute_rollup
from betwatch.operators.volume import volume_alert, volume_counts_raw, volume_counts_rollup, volume_windows
from builders import bet, bets_df, casinos_df, empty_bets, names_df, ts

AS_OF = ts("2024-01-29T12:02:00")
W = volume_windows(AS_OF)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

# Made-up rows: (game, minutes before the current window ends, casino, stake).
rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 26 * 60), st.sampled_from(["wl_1", "wl_test", None]),
              st.sampled_from([0, 1, 5])),
    min_size=1, max_size=60,
)


def _feed(spark, rows, repeat_first: bool = False):
    out = [bet(f"x{i}", W.current.end - timedelta(minutes=m, seconds=1), g, casino=c, bet_size=s)
           for i, (g, m, c, s) in enumerate(rows)]
    if repeat_first:
        out.append(out[0])
    return bet_feed(bets_df(spark, out), empty_bets(spark))


def _counts(df):
    """Counts per game, leaving out games with nothing in either window."""
    return sorted((r.game_type, r.game_id, r.cur_bets, r.base_bets) for r in df.collect() if r.cur_bets or r.base_bets)


@SETTINGS
@given(rows=rows_strategy)
def test_raw_and_rollup_agree_without_repeats(spark, rows):
    feed = _feed(spark, rows)
    raw = volume_counts_raw(feed, casinos_df(spark), W)
    rolled = volume_counts_rollup(minute_rollup(feed), casinos_df(spark), W)
    assert _counts(raw) == _counts(rolled)
    rule = VolumeRule(min_baseline=0.0)
    a = sorted(tuple(r) for r in volume_alert(raw, names_df(spark), rule).collect())
    b = sorted(tuple(r) for r in volume_alert(rolled, names_df(spark), rule).collect())
    assert a == b


@SETTINGS
@given(rows=rows_strategy)
def test_merging_partial_rollups_changes_no_count(spark, rows):
    feed = _feed(spark, rows, repeat_first=True)
    whole = minute_rollup(feed)
    # The same rows split in two halves, one half delivered twice.
    halves = minute_rollup(feed.where(F.col("bet_id") < "x5"))
    rest = minute_rollup(feed.where(F.col("bet_id") >= "x5"))
    merged = merge_partial_rollup(halves.unionByName(rest).unionByName(rest))
    key = ["minute", "game_type", "game_id", "casino_id", "bets"]
    assert sorted(tuple(r[k] for k in key) for r in merged.collect()) == sorted(
        tuple(r[k] for k in key) for r in whole.collect())


@SETTINGS
@given(rows=rows_strategy)
def test_repeats_only_raise_raw_counts(spark, rows):
    plain = {(r.game_type, r.game_id): (r.cur_bets, r.base_bets)
             for r in volume_counts_raw(_feed(spark, rows), casinos_df(spark), W).collect()}
    again = {(r.game_type, r.game_id): (r.cur_bets, r.base_bets)
             for r in volume_counts_raw(_feed(spark, rows, True), casinos_df(spark), W).collect()}
    for k, (c, b) in plain.items():
        assert again[k][0] >= c and again[k][1] >= b
