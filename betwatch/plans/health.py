"""Feed-health and reconciliation jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from betwatch.config import DEFAULT_AS_OF, SketchSettings
from betwatch.functions.expr import half_even_ratio, in_period, round_even, utc_date
from betwatch.operators import feed_health as H
from betwatch.operators.feed import bet_feed, exclude_test_casinos, is_placed, latest_versions, placed_bets
from betwatch.operators.rollups import estimated_bets_by, is_promo, is_settled, minute_rollup_sketch
from betwatch.sources.dimensions import fun_currency_symbols
from betwatch.sources.tables import Tables

SUM = "decimal(28,4)"


def feed_freshness(spark: SparkSession, data_dir: str, as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """How far each feed's newest arrived bet lags behind ``as_of``."""
    t = Tables(spark, data_dir)
    return H.feed_freshness(bet_feed(t.slot_actions, t.live_bets, ["created_at", "synced_at"]), as_of)


def ingestion_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival-lag percentiles and late counts per feed and arrival day."""
    t = Tables(spark, data_dir)
    return H.ingestion_lag_profile(bet_feed(t.slot_actions, t.live_bets, ["created_at", "synced_at"]))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per feed and hour that arrived too late for the minute check or
    the quarter-hour volume window."""
    t = Tables(spark, data_dir)
    return H.late_arrivals(bet_feed(t.slot_actions, t.live_bets, ["created_at", "synced_at"]))


def count_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows, distinct bets and settled bets per day, feed and game."""
    t = Tables(spark, data_dir)
    return H.count_modes(bet_feed(t.slot_actions, t.live_bets,
                                  ["bet_id", "version", "created_at", "game_id", "bet_size", "status"]))


def player_reach_approx(spark: SparkSession, data_dir: str, sketch: SketchSettings = SketchSettings()) -> DataFrame:
    """Exact distinct bets and estimated distinct players per day and game."""
    t = Tables(spark, data_dir)
    feed = bet_feed(t.slot_actions, t.live_bets, ["bet_id", "created_at", "game_id", "casino_id", "player_id", "bet_size"])
    rows = exclude_test_casinos(placed_bets(feed), t.casinos)
    player = F.to_json(F.array(F.coalesce("casino_id", F.lit("")), F.coalesce("player_id", F.lit(""))))
    keys = ["day", "game_type", "game_id"]
    rows = rows.withColumn("day", utc_date("created_at"))
    bets = rows.groupBy(keys).agg(F.count_distinct("bet_id").alias("bets"))
    players = rows.groupBy(keys).agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(player, sketch.lg_nom_entries)).cast("long").alias("players")
    )
    return bets.join(players, keys)


def rollup_reconciliation(spark: SparkSession, data_dir: str, start: datetime | str | None = None,
                          end: datetime | str | None = None) -> DataFrame:
    """Sketch rollup against exact raw counts per feed and game, in percent."""
    t = Tables(spark, data_dir)
    feed = bet_feed(t.slot_actions, t.live_bets, ["bet_id", "created_at", "game_id", "casino_id", "bet_size"])
    feed = feed.where(in_period("created_at", start, end))
    raw = placed_bets(feed).groupBy("game_type", "game_id").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_distinct("bet_id").alias("raw_bets")
    )
    rollup = estimated_bets_by(minute_rollup_sketch(feed), ["game_type", "game_id"], out="rollup_bets")
    j = raw.join(rollup, ["game_type", "game_id"], "left")
    return j.select(
        "game_type", "game_id", "raw_rows", "raw_bets",
        F.coalesce("rollup_bets", F.lit(0)).cast("long").alias("rollup_bets"),
        half_even_ratio("(raw_rows - raw_bets) * 100", "raw_bets", 2).alias("rows_vs_bets_pct"),
        ((F.coalesce("rollup_bets", F.lit(0)) - F.col("raw_bets")) * 100.0 / F.col("raw_bets")).alias(
            "rollup_vs_bets_pct"
        ),
    )


def money_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stakes and RTP seen by the payout detector against the daily rollup's
    non-promo, non-test totals, per day and feed.

    One pass over the newest version of each bet computes both sides with
    conditional sums.
    """
    t = Tables(spark, data_dir)
    feed = bet_feed(t.slot_actions, t.live_bets,
                    ["bet_id", "version", "created_at", "casino_id", "currency", "bet_size", "bet_eur", "win_eur",
                     "status", "free_spins"])
    latest = latest_versions(feed, ["game_type", "bet_id"]).where(is_settled() & ~is_promo())
    latest = latest.withColumn("casino_id", F.coalesce("casino_id", F.lit("")))
    latest = exclude_test_casinos(latest, t.casinos)
    fun = fun_currency_symbols(t.currencies).select(F.col("symbol").alias("_fun"), F.lit(True).alias("_is_fun"))
    rows = latest.join(fun, F.col("currency") == F.col("_fun"), "left")
    zero = F.lit(0).cast("decimal(18,4)")
    bet = F.coalesce("bet_eur", zero)
    win = F.coalesce("win_eur", zero)
    det = F.col("_is_fun").isNull()
    daily = is_placed()
    zsum = F.lit(0).cast(SUM)
    g = rows.groupBy(utc_date("created_at").alias("day"), "game_type").agg(
        F.coalesce(F.sum(F.when(det, bet)), zsum).cast(SUM).alias("det_bet_eur"),
        F.coalesce(F.sum(F.when(det, win)), zsum).cast(SUM).alias("det_win_eur"),
        F.coalesce(F.sum(F.when(daily, bet)), zsum).cast(SUM).alias("daily_bet_eur"),
        F.coalesce(F.sum(F.when(daily, win)), zsum).cast(SUM).alias("daily_win_eur"),
        F.count_if(det | daily).alias("_n"),
    ).where(F.col("_n") > 0)

    def rtp(w, b):
        return F.when(F.col(b) != 0, F.col(w).cast("double") * 100.0 / F.col(b).cast("double"))

    det_rtp, daily_rtp = rtp("det_win_eur", "det_bet_eur"), rtp("daily_win_eur", "daily_bet_eur")
    return g.select(
        "day", "game_type", "det_bet_eur", "det_win_eur", "daily_bet_eur", "daily_win_eur",
        half_even_ratio("det_win_eur * 100", "det_bet_eur", 2).alias("det_rtp"),
        half_even_ratio("daily_win_eur * 100", "daily_bet_eur", 2).alias("daily_rtp"),
        round_even(det_rtp - daily_rtp, 2).alias("rtp_gap_pp"),
    )
