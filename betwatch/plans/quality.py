"""Data-quality jobs: the six missing-dimension checks on the last closed
minute, their history per minute, row-level flags and the unknown-key
report."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from betwatch.config import (
    DEFAULT_AS_OF,
    FIELD_CASINO,
    FIELD_COUNTRY,
    FIELD_CURRENCY,
    FIELD_EUR,
    FIELD_GAME,
    FIELD_PLAYER,
    QualityRule,
)
from betwatch.functions.expr import in_period, minute_of
from betwatch.operators.feed import TimeRange, bet_feed, exclude_test_casinos, trailing_window
from betwatch.operators.quality import ALL_FIELDS, missing_rates, quality_flags, unknown_keys, with_test_flag
from betwatch.sources.tables import Tables

FEED_COLUMNS = ["bet_id", "version", "created_at", "synced_at", "game_id", "casino_id", "player_id",
                "country", "currency", "bet_size", "bet_eur"]


def _feed(t: Tables) -> DataFrame:
    return bet_feed(t.slot_actions, t.live_bets, FEED_COLUMNS, tag="feed_type")


def last_closed_minute(as_of: datetime | str, rule: QualityRule = QualityRule()) -> TimeRange:
    return trailing_window(as_of, rule.window, timedelta(minutes=1), rule.lag)


def missing_checks(spark: SparkSession, data_dir: str, as_of: datetime | str = DEFAULT_AS_OF,
                   fields: Sequence[str] = ALL_FIELDS) -> DataFrame:
    """Share of the last closed minute's rows failing each check, per feed.

    Every row version counts, zero stakes included; rows of current test
    casinos are left out. One read of each feed serves all checks.
    """
    t = Tables(spark, data_dir)
    w = last_closed_minute(as_of)
    rows = exclude_test_casinos(_feed(t).where(w.contains("created_at")), t.casinos)
    flagged = quality_flags(rows, t.casinos, t.currencies, t.games, fields)
    return missing_rates(flagged, ["feed_type"], fields).orderBy(F.col("null_pct").desc(), "feed_type", "field")


def missing_dimensions(spark: SparkSession, data_dir: str, as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """All six missing-dimension checks in one job."""
    return missing_checks(spark, data_dir, as_of, ALL_FIELDS)


def missing_casino(spark: SparkSession, data_dir: str, as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Rows whose casino is empty or not a current casino."""
    return missing_checks(spark, data_dir, as_of, (FIELD_CASINO,))


def missing_country(spark: SparkSession, data_dir: str, as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Rows whose country is not exactly two capitals A-Z."""
    return missing_checks(spark, data_dir, as_of, (FIELD_COUNTRY,))


def missing_game(spark: SparkSession, data_dir: str, as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Rows whose game is empty or not in the current catalog."""
    return missing_checks(spark, data_dir, as_of, (FIELD_GAME,))


def missing_currency(spark: SparkSession, data_dir: str, as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Rows whose currency is empty or not a current symbol."""
    return missing_checks(spark, data_dir, as_of, (FIELD_CURRENCY,))


def missing_player(spark: SparkSession, data_dir: str, as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Rows without a player id."""
    return missing_checks(spark, data_dir, as_of, (FIELD_PLAYER,))


def missing_eur_conversion(spark: SparkSession, data_dir: str, as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Rows with a stake but no EUR stake."""
    return missing_checks(spark, data_dir, as_of, (FIELD_EUR,))


def _span_rows(t: Tables, start, end) -> DataFrame:
    feed = _feed(t)
    feed = feed.where(in_period("created_at", start, end))
    return feed


def missing_rate_history(spark: SparkSession, data_dir: str, start: datetime | str | None = None,
                         end: datetime | str | None = None) -> DataFrame:
    """All six checks for every minute of ``[start, end)`` (default: all
    history) in one pass over the feeds."""
    t = Tables(spark, data_dir)
    rows = exclude_test_casinos(_span_rows(t, start, end), t.casinos).withColumn("minute", minute_of("created_at"))
    flagged = quality_flags(rows, t.casinos, t.currencies, t.games)
    return missing_rates(flagged, ["minute", "feed_type"])


def bet_quality_flags(spark: SparkSession, data_dir: str, start: datetime | str | None = None,
                      end: datetime | str | None = None) -> DataFrame:
    """Every row of the period with the six check flags and its test flag."""
    t = Tables(spark, data_dir)
    flagged = with_test_flag(quality_flags(_span_rows(t, start, end), t.casinos, t.currencies, t.games), t.casinos)
    return flagged.select(
        "feed_type", "bet_id", "version", "created_at", "bad_casino", "bad_country", "bad_game",
        "bad_currency", "bad_player", "bad_eur", "is_test",
    )


def unknown_key_report(spark: SparkSession, data_dir: str, start: datetime | str | None = None,
                       end: datetime | str | None = None) -> DataFrame:
    """Empty or unknown casino, game and currency values, with volumes."""
    t = Tables(spark, data_dir)
    return unknown_keys(_span_rows(t, start, end), t.casinos, t.currencies, t.games)
