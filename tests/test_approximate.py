"""Jobs without reference SQL: brute force, exact counterparts and error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from betwatch.operators.backtest import player_buckets, rtp_breach_counts
from betwatch.operators.feed import bet_feed
from betwatch.plans import health, rollups


def test_sketch_rollup_within_bounds(spark, sf001):
    approx = {(r.minute, r.game_type, r.game_id, r.casino_id): r.bets
              for r in rollups.minute_rollup_sketch(spark, sf001).collect()}
    exact = {(r.minute, r.game_type, r.game_id, r.casino_id): r.bets
             for r in rollups.minute_rollup(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= (1 if n < 50 else 0.02 * n)


def test_reconciliation_and_reach_within_bounds(spark, sf001):
    for r in health.rollup_reconciliation(spark, sf001).collect():
        assert r.raw_rows >= r.raw_bets
        assert abs(r.rollup_bets - r.raw_bets) <= (1 if r.raw_bets < 50 else 0.02 * r.raw_bets)
    from betwatch.operators.feed import exclude_test_casinos, placed_bets
    from betwatch.sources.tables import Tables

    t = Tables(spark, sf001)
    rows = exclude_test_casinos(placed_bets(bet_feed(t.slot_actions, t.live_bets)), t.casinos)
    exact = {(r.day, r.game_type, r.game_id): r.players for r in rows.groupBy(
        F.to_date("created_at").alias("day"), "game_type", "game_id").agg(
        F.count_distinct(F.coalesce("casino_id", F.lit("")), F.coalesce("player_id", F.lit(""))).alias("players")
    ).collect()}
    reach = {(r.day, r.game_type, r.game_id): r.players for r in health.player_reach_approx(spark, sf001).collect()}
    assert reach.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(reach[k] - n) <= (1 if n < 50 else 0.02 * n)


def test_lag_percentiles_within_one_percent_of_rank(spark, sf001):
    from betwatch.sources.tables import Tables

    t = Tables(spark, sf001)
    lags = bet_feed(t.slot_actions, t.live_bets, ["created_at", "synced_at"]).select(
        "game_type", F.to_date("synced_at").alias("day"),
        ((F.unix_micros("synced_at") - F.unix_micros("created_at")) / 1e6).alias("lag"))
    by_group: dict = {}
    for r in lags.collect():
        by_group.setdefault((r.game_type, r.day), []).append(r.lag)
    for r in health.ingestion_lag_profile(spark, sf001).collect():
        values = sorted(by_group[(r.game_type, r.day)])
        n = len(values)
        assert r.rows == n and r.late_rows == sum(v > 120 for v in values)
        for p, got in ((0.5, r.p50_s), (0.95, r.p95_s), (0.99, r.p99_s)):
            exact_rank = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= max(1, 0.01 * n)


def test_sketch_alert_agrees_with_exact_alert(spark, sf001):
    from betwatch.plans import volume

    for as_of in ("2025-06-09T12:02:00", "2025-06-07T20:47:00", "2025-06-08T09:32:00"):
        exact = {(r.game_type, r.game_id): r.pct_of_baseline
                 for r in volume.volume_drop_rollup(spark, sf001, as_of).collect()}
        approx = {(r.game_type, r.game_id): r.pct_of_baseline
                  for r in volume.volume_drop_sketch(spark, sf001, as_of).collect()}
        for key, pct in exact.items():
            limit = 50.0 if key[0] == "all" else 25.0
            if pct < 0.95 * limit:
                assert key in approx and abs(approx[key] - pct) <= 0.05 * max(pct, 0.1)
        for key in approx:
            assert key in exact or approx[key] > 0.95 * (50.0 if key[0] == "all" else 25.0)
