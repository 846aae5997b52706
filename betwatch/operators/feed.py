"""Building blocks over the raw bet feeds.

The two feeds (slot actions and live bets) share one schema. Operators here
stack them, pick the rows a check counts, snapshot the newest version of each
bet and attach names. They are lazy and push their time filters down to the
Parquet scan, since every bound is a literal.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from betwatch.config import (
    LIVE,
    REAL_MONEY_FREE_SPINS,
    SETTLED_STATUSES,
    SLOT,
    TOTAL_GAME_ID,
    TOTAL_GAME_NAME,
)
from betwatch.functions.expr import as_utc, floor_time, in_range
from betwatch.sources.dimensions import fun_currency_symbols, test_casino_ids
from betwatch.sources.tables import BET_COLUMNS


@dataclass(frozen=True)
class TimeRange:
    """Half-open ``[start, end)`` interval of event time."""

    start: datetime
    end: datetime

    def shift(self, delta: timedelta) -> "TimeRange":
        return TimeRange(self.start + delta, self.end + delta)

    def cover(self, other: "TimeRange") -> "TimeRange":
        return TimeRange(min(self.start, other.start), max(self.end, other.end))

    def contains(self, col: str = "created_at"):
        return in_range(col, self.start, self.end)


def trailing_window(
    as_of: datetime | str, length: timedelta, align: timedelta, lag: timedelta = timedelta(0)
) -> TimeRange:
    """``[end - length, end)`` with ``end = floor(as_of - lag, align)``.

    Only complete buckets count: the lag leaves room for ingestion delay and
    the alignment keeps a partly filled bucket out.
    """
    end = floor_time(as_utc(as_of) - lag, align)
    return TimeRange(end - length, end)


def bet_feed(slots: DataFrame, live: DataFrame, columns: Sequence[str] | None = None,
             tag: str = "game_type") -> DataFrame:
    """Both feeds stacked, tagged ``slot`` or ``live`` in column ``tag``.

    Duplicates and every version are kept. ``columns`` prunes the scan.
    """
    cols = list(columns) if columns else BET_COLUMNS
    return slots.select(F.lit(SLOT).alias(tag), *cols).unionByName(
        live.select(F.lit(LIVE).alias(tag), *cols)
    )


def is_placed(tag: str = "game_type"):
    """A placed bet: a slot row with a positive stake, or any live row."""
    return (F.col(tag) == LIVE) | (F.col("bet_size") > 0)


def placed_bets(feed: DataFrame, tag: str = "game_type") -> DataFrame:
    """Rows that are bets. Play money stays in."""
    return feed.where(is_placed(tag))


def exclude_test_casinos(df: DataFrame, casinos: DataFrame, col: str = "casino_id") -> DataFrame:
    """Drop rows from casinos that are currently test casinos.

    Unknown casinos and rows without a casino stay in.
    """
    test = test_casino_ids(casinos)
    if col != "casino_id":
        test = test.withColumnRenamed("casino_id", col)
    return df.join(test, col, "left_anti")


def exclude_games(df: DataFrame, ids: Sequence[str], col: str = "game_id") -> DataFrame:
    """Drop the listed games by exact id."""
    ids = list(ids)
    if not ids:
        return df
    return df.where(~F.col(col).isin(ids))


def in_catalog(df: DataFrame, catalog: DataFrame, col: str = "game_id") -> DataFrame:
    """Keep rows whose game is in ``catalog`` (current catalog rows)."""
    keys = catalog.select(F.col("game_id").alias(col))
    return df.join(keys, col, "left_semi")


def latest_versions(feed: DataFrame, keys: Sequence[str] = ("game_type", "bet_id")) -> DataFrame:
    """The newest version of every bet.

    Implemented as ``max`` of a struct led by the version, grouped by the bet
    key, so duplicates collapse in the map-side partial aggregate before the
    shuffle. Rows equal in key and version are copies, so which one wins a
    tie does not matter.
    """
    keys = list(keys)
    payload = [c for c in feed.columns if c not in keys and c != "version"]
    latest = feed.groupBy(*keys).agg(F.expr(f"max(struct(version, {', '.join(payload)}))").alias("_v"))
    return latest.select(*keys, "_v.*")


def is_settled_real_money() -> Column:
    """Status COMPLETED or FINALIZED and ``free_spins`` NULL, '' or '0'."""
    return F.col("status").isin(list(SETTLED_STATUSES)) & (
        F.col("free_spins").isNull() | F.col("free_spins").isin(list(REAL_MONEY_FREE_SPINS))
    )


def exclude_play(rows: DataFrame, casinos: DataFrame, currencies: DataFrame) -> DataFrame:
    """Drop rows of current test casinos and of current play-money currencies."""
    fun = fun_currency_symbols(currencies).withColumnRenamed("symbol", "currency")
    return exclude_test_casinos(rows, casinos).join(fun, "currency", "left_anti")


def settled_real_money(bets: DataFrame, casinos: DataFrame, currencies: DataFrame) -> DataFrame:
    """Settled, real-money bets outside test casinos.

    Apply it to the newest version of each bet, so status and flags are those
    of the winning version. NULL casino and player become ''.
    """
    kept = bets.where(is_settled_real_money()).withColumn(
        "casino_id", F.coalesce(F.col("casino_id"), F.lit(""))
    ).withColumn("player_id", F.coalesce(F.col("player_id"), F.lit("")))
    return exclude_play(kept, casinos, currencies)


def with_game_name(df: DataFrame, names: DataFrame, col: str = "game_id") -> DataFrame:
    """Add ``game_name``: the dictionary name, else the id itself.

    The platform-total row is named ``All games (platform total)``.
    """
    n = names.select(F.col("game_id").alias("_nid"), F.col("name").alias("_name"))
    joined = df.join(n, F.col(col) == F.col("_nid"), "left")
    name = (
        F.when(F.col(col) == TOTAL_GAME_ID, F.lit(TOTAL_GAME_NAME))
        .otherwise(F.coalesce(F.col("_name"), F.col(col)))
    )
    return joined.withColumn("game_name", name).drop("_nid", "_name")
