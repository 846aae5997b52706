"""Feed health: freshness, arrival lag, late rows and the ways bets are counted."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from betwatch.functions.expr import as_utc, half_even_ratio, hour_of, minute_of, quarter_of, seconds_between, ts_lit, utc_date
from betwatch.operators.feed import is_placed, latest_versions
from betwatch.operators.rollups import is_settled


def feed_freshness(feed: DataFrame, as_of: datetime | str) -> DataFrame:
    """Per feed: newest creation and arrival time seen by ``as_of`` and the lag."""
    rows = feed.where(F.col("synced_at") <= ts_lit(as_of))
    g = rows.groupBy("game_type").agg(
        F.max("created_at").alias("last_created_at"), F.max("synced_at").alias("last_synced_at")
    )
    return g.withColumn("lag_s", seconds_between(ts_lit(as_utc(as_of)), F.col("last_created_at")))


def ingestion_lag_profile(feed: DataFrame, late_after_s: int = 120, accuracy: int = 10000) -> DataFrame:
    """Arrival lag per feed and arrival day: exact row and late counts,
    approximate 50/95/99th percentiles (rank error about 1/accuracy)."""
    lag = seconds_between("synced_at", "created_at")
    rows = feed.select("game_type", utc_date("synced_at").alias("day"), lag.alias("lag"))
    g = rows.groupBy("game_type", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lag") > late_after_s).alias("late_rows"),
        F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy).alias("p"),
    )
    return g.select(
        "game_type", "day", "rows", "late_rows",
        F.col("p")[0].alias("p50_s"), F.col("p")[1].alias("p95_s"), F.col("p")[2].alias("p99_s"),
    )


def late_arrivals(feed: DataFrame, grace_s: int = 120) -> DataFrame:
    """Rows per feed and creation hour that arrived after the minute check or
    the quarter-hour window that should have seen them."""
    minute_close = minute_of("created_at") + F.expr(f"INTERVAL {60 + grace_s} SECONDS")
    quarter_close = quarter_of("created_at") + F.expr(f"INTERVAL {900 + grace_s} SECONDS")
    g = feed.groupBy("game_type", hour_of("created_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("synced_at") >= minute_close).alias("after_minute"),
        F.count_if(F.col("synced_at") >= quarter_close).alias("after_quarter"),
    )
    return g.withColumn("late_pct", half_even_ratio("after_minute * 100", "rows", 2))


def count_modes(feed: DataFrame) -> DataFrame:
    """Per day x feed x game: placed rows, distinct bets and settled bets.

    Settled uses each bet's newest version over all its rows; both sides are
    aggregated per bet before they are joined on the bet key.
    """
    placed = feed.where(is_placed()).groupBy(
        "game_type", "bet_id", utc_date("created_at").alias("day"), "game_id"
    ).agg(F.count(F.lit(1)).alias("n"))
    latest = latest_versions(feed.select("game_type", "bet_id", "version", "status"), ["game_type", "bet_id"])
    joined = placed.join(latest.select("game_type", "bet_id", is_settled().alias("settled")),
                         ["game_type", "bet_id"], "left")
    return joined.groupBy("day", "game_type", "game_id").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("bets"),
        F.count_if(F.coalesce(F.col("settled"), F.lit(False))).alias("settled"),
    )
