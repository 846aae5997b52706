"""Inactive-game jobs and their building blocks: lifecycle, same-hour
profile, previous-day volume, last-hour traffic, activity and the catalog
census."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from betwatch.config import DEFAULT_AS_OF, InactivityRule
from betwatch.functions.expr import as_utc, ts_lit, utc_date
from betwatch.operators.feed import bet_feed, exclude_test_casinos, placed_bets, with_game_name
from betwatch.operators.inactivity import (
    game_activity as _game_activity,
    game_history,
    game_history_from_rollups,
    game_lifecycle as _game_lifecycle,
    inactive_games,
    inactivity_windows,
    monitored_rows,
    previous_day_volume as _previous_day_volume,
    recent_traffic as _recent_traffic,
    same_hour_profile as _same_hour_profile,
    window_bets,
)
from betwatch.operators.rollups import rollup_bet_rows, stored_rollup
from betwatch.sources.dimensions import current_games
from betwatch.sources.tables import Tables

FEED_COLUMNS = ["bet_id", "created_at", "game_id", "casino_id", "player_id", "bet_size"]


class _Parts:
    """The per-game branches of the inactivity check at one ``as_of``.

    The feed is scanned three times: once over all history for the
    lifecycle and the covered history, once over the last eight days for
    the same-hour profile and the previous day (one aggregation), and once
    over the last hour for the traffic; each branch is one row per game
    before the joins.
    """

    def __init__(self, spark: SparkSession, data_dir: str, as_of, rule: InactivityRule,
                 rollup_path: str | None = None, daily_path: str | None = None):
        self.t = Tables(spark, data_dir)
        self.rule = rule
        self.as_of = as_utc(as_of)
        self.w = inactivity_windows(as_of, rule)
        self.feed = bet_feed(self.t.slot_actions, self.t.live_bets, FEED_COLUMNS)
        if rollup_path and daily_path:
            history = game_history_from_rollups(spark.read.parquet(daily_path), spark.read.parquet(rollup_path),
                                                self.as_of)
        else:
            history = game_history(placed_bets(self.feed), self.t.casinos, self.as_of)
        self.life = _game_lifecycle(history, self.as_of, self.w, rule)
        span = self.w.history.cover(self.w.previous_day).cover(self.w.window)
        self.recent = monitored_rows(self.feed, self.t.casinos, span=span)
        if rollup_path:
            # The profile and the previous day read the stored minute rollup
            # (their windows are minute-aligned); only the last hour reads raw rows.
            stored = stored_rollup(spark.read.parquet(rollup_path), self.w.history.cover(self.w.previous_day))
            history_rows = exclude_test_casinos(rollup_bet_rows(stored), self.t.casinos)
        else:
            history_rows = self.recent
        self.history_rows = history_rows
        self.slots = window_bets(history_rows, self.w, rule)

    def lifecycle(self) -> DataFrame:
        return self.life.select("game_id", "first_bet_day", "bets_yday", "stage")

    def profile(self) -> DataFrame:
        return _same_hour_profile(self.life, self.slots, self.rule)

    def previous_day(self) -> DataFrame:
        rows = self.history_rows.where(self.w.previous_day.contains("created_at"))
        return _previous_day_volume(window_bets(rows, self.w, self.rule))

    def traffic(self) -> DataFrame:
        return _recent_traffic(self.recent, self.w)

    def activity(self) -> DataFrame:
        return _game_activity(self.life, self.slots, self.traffic(), self.rule)


def inactive_game(spark: SparkSession, data_dir: str, as_of: datetime | str = DEFAULT_AS_OF,
                  excluded_games: tuple[str, ...] = (), rollup_path: str | None = None,
                  daily_path: str | None = None) -> DataFrame:
    """Monitored catalog games with no bet in the last hour, with the bets
    they normally take in it; highest expectation first.

    ``rollup_path`` names a stored exact minute rollup for the same-hour
    profile and the previous day; with ``daily_path`` (the stored daily
    rollup) as well, the lifecycle and the covered history come from the
    rollups too, and only the last hour reads raw rows.
    """
    rule = InactivityRule(excluded_games=tuple(excluded_games))
    p = _Parts(spark, data_dir, as_of, rule, rollup_path, daily_path)
    hits = inactive_games(p.activity(), current_games(p.t.games), rule)
    out = with_game_name(hits, p.t.game_names).select(
        "game_id", "game_name", "game_type", "lifecycle", "expected_bets"
    )
    return out.orderBy(F.col("expected_bets").desc(), "game_id")


def game_lifecycle(spark: SparkSession, data_dir: str, as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """First bet day, yesterday's bets and stage of every game with a bet."""
    return _Parts(spark, data_dir, as_of, InactivityRule()).lifecycle()


def same_hour_profile(spark: SparkSession, data_dir: str, as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Bets in the same 60-minute clock window on each of the previous days."""
    return _Parts(spark, data_dir, as_of, InactivityRule()).profile()


def previous_day_volume(spark: SparkSession, data_dir: str, as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Distinct bets per game in the 24 hours before the last hour."""
    return _Parts(spark, data_dir, as_of, InactivityRule()).previous_day()


def recent_traffic(spark: SparkSession, data_dir: str, as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Bet rows and distinct players per game in the last hour, both feeds."""
    return _Parts(spark, data_dir, as_of, InactivityRule()).traffic()


def game_activity(spark: SparkSession, data_dir: str, as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Every game with a bet and what it did recently, gaps filled with 0."""
    return _Parts(spark, data_dir, as_of, InactivityRule()).activity()


def catalog_census(spark: SparkSession, data_dir: str, as_of: datetime | str = DEFAULT_AS_OF,
                   excluded_games: tuple[str, ...] = (), new_release_days: int = 7) -> DataFrame:
    """Stage of every current catalog game: excluded, pre-launch, new
    release, retired or established (first match wins)."""
    t = Tables(spark, data_dir)
    as_of = as_utc(as_of)
    today = as_of.date()
    feed = bet_feed(t.slot_actions, t.live_bets, ["created_at", "game_id", "casino_id", "bet_size"])
    rows = exclude_test_casinos(placed_bets(feed.where(F.col("created_at") < ts_lit(as_of))), t.casinos)
    day = utc_date("created_at")
    bets = rows.groupBy("game_id").agg(
        F.min(day).alias("first_bet_day"),
        F.max(day).alias("last_bet_day"),
        F.count_if(day == F.lit(today - timedelta(days=1))).alias("_yday"),
    )
    games = current_games(t.games).select("game_id").join(bets, "game_id", "left")
    excluded = list(excluded_games)
    stage = (
        F.when(F.col("game_id").isin(excluded) if excluded else F.lit(False), F.lit("excluded"))
        .when(F.col("first_bet_day").isNull(), F.lit("pre-launch"))
        .when(F.col("first_bet_day") >= F.lit(today - timedelta(days=new_release_days)), F.lit("new release"))
        .when(F.col("_yday") == 0, F.lit("retired"))
        .otherwise(F.lit("established"))
    )
    out = with_game_name(games.withColumn("stage", stage), t.game_names)
    return out.select("game_id", "game_name", "stage", "first_bet_day", "last_bet_day")
