"""The per-minute quality stream equals the batch checks on the rows that
arrived in time."""

from __future__ import annotations

from pyspark.sql import functions as F

from betwatch.operators.feed import bet_feed, exclude_test_casinos
from betwatch.operators.quality import missing_rates, quality_flags
from betwatch.plans import streams
from betwatch.sources.tables import Tables


def test_stream_matches_batch(spark, sf001):
    got = {(r.minute, r.feed_type, r.field): r.null_pct for r in streams.stream_missing_rate(spark, sf001).collect()}
    t = Tables(spark, sf001)
    feed = bet_feed(t.slot_actions, t.live_bets, tag="feed_type").withColumn(
        "minute", F.date_trunc("minute", "created_at"))
    in_time = feed.where(F.col("synced_at") < F.col("minute") + F.expr("INTERVAL 3 MINUTES"))
    rows = exclude_test_casinos(in_time, t.casinos)
    flagged = quality_flags(rows, t.casinos, t.currencies, t.games)
    want = {(r.minute, r.feed_type, r.field): r.null_pct for r in missing_rates(flagged, ["minute", "feed_type"]).collect()}
    assert got and got == want
