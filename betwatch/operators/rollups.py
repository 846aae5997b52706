"""Pre-aggregated tables the detectors read instead of the raw feeds.

* minute rollup   - distinct bets per minute x feed x game x casino, stored
                    as a mergeable state (exact id set or a theta sketch) so
                    partial rows from replays, backfills and micro-batches can
                    be merged without double counting;
* player buckets  - settled real-money stakes and wins per 15 minutes x game
                    x casino x player, the input of the payout checks;
* daily rollup    - bets and settled money per day x feed x game x test flag
                    x promo flag, the input of lifecycle and reconciliation.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from betwatch.config import REAL_MONEY_FREE_SPINS, SETTLED_STATUSES, SketchSettings
from betwatch.functions.expr import as_utc, floor_time, floor_to, in_range, minute_of, utc_date
from betwatch.operators.feed import latest_versions, placed_bets, settled_real_money
from betwatch.sources.dimensions import test_casino_ids

ROLLUP_KEY = ["minute", "game_type", "game_id", "casino_id"]


def _rollup_input(feed: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    return placed_bets(feed).select(
        *extra_keys,
        minute_of("created_at").alias("minute"),
        "game_type",
        "game_id",
        F.coalesce(F.col("casino_id"), F.lit("")).alias("casino_id"),
        "bet_id",
        "created_at",
    )


def minute_rollup(feed: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Exact minute rollup of placed bets; test casinos are kept.

    Columns: ``minute, game_type, game_id, casino_id, bet_ids, bets,
    first_at, day``. ``bet_ids`` is the sorted set of distinct bet ids, the
    mergeable state; ``bets`` its size; ``first_at`` the earliest creation
    time in the row. A set holds one minute of one game and casino, so its
    size is bounded by the feed rate, never by history. ``extra_keys`` adds
    grouping columns, for partial rollups kept per batch or arrival hour.
    """
    src = _rollup_input(feed, extra_keys)
    out = src.groupBy(*extra_keys, *ROLLUP_KEY).agg(
        F.array_sort(F.collect_set("bet_id")).alias("bet_ids"),
        F.min("created_at").alias("first_at"),
    )
    return out.select(
        *extra_keys,
        *ROLLUP_KEY,
        "bet_ids",
        F.size("bet_ids").cast("long").alias("bets"),
        "first_at",
        utc_date("minute").alias("day"),
    )


def minute_rollup_sketch(feed: DataFrame, sketch: SketchSettings = SketchSettings()) -> DataFrame:
    """Minute rollup holding a theta sketch of the bet ids per row.

    Columns: ``minute, game_type, game_id, casino_id, bet_sketch, bets,
    first_at, day``. Sketches of any set of rows merge with
    ``theta_union_agg`` into an estimate of that set's distinct bets.
    """
    src = _rollup_input(feed)
    out = src.groupBy(*ROLLUP_KEY).agg(
        F.theta_sketch_agg("bet_id", sketch.lg_nom_entries).alias("bet_sketch"),
        F.min("created_at").alias("first_at"),
    )
    return out.select(
        *ROLLUP_KEY,
        "bet_sketch",
        F.theta_sketch_estimate("bet_sketch").cast("long").alias("bets"),
        "first_at",
        utc_date("minute").alias("day"),
    )


def merge_partial_rollup(partials: DataFrame, key: Sequence[str] = ROLLUP_KEY) -> DataFrame:
    """Merge partial exact rollup rows to one row per ``key``.

    The id sets are unioned, so a bet present in several partial rows counts
    once. Use it at the minute grain, where a merged set stays one minute's
    ids; coarser grains go through :func:`distinct_bets_by`.
    """
    key = list(key)
    out = partials.groupBy(*key).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("bet_ids")))).alias("bet_ids"),
        F.min("first_at").alias("first_at"),
    )
    cols = [*key, "bet_ids", F.size("bet_ids").cast("long").alias("bets"), "first_at"]
    if "minute" in key:
        cols.append(utc_date("minute").alias("day"))
    return out.select(*cols)


def merge_partial_sketches(partials: DataFrame, key: Sequence[str] = ROLLUP_KEY,
                           sketch: SketchSettings = SketchSettings()) -> DataFrame:
    """Merge partial sketch rollup rows to one row per ``key``."""
    key = list(key)
    out = partials.groupBy(*key).agg(
        F.theta_union_agg("bet_sketch", sketch.lg_nom_entries).alias("bet_sketch"),
        F.min("first_at").alias("first_at"),
    )
    cols = [*key, "bet_sketch", F.theta_sketch_estimate("bet_sketch").cast("long").alias("bets"), "first_at"]
    if "minute" in key:
        cols.append(utc_date("minute").alias("day"))
    return out.select(*cols)


def distinct_bets_by(rollup: DataFrame, key: Sequence[str], out: str = "bets") -> DataFrame:
    """Exact distinct bets of an exact rollup, grouped by the columns ``key``.

    The id sets are exploded and counted with one distinct aggregate, which
    Spark shuffles on the group key plus the bet id: a hot game is spread
    over all tasks and no row ever holds a whole day's ids.
    """
    key = list(key)
    exploded = rollup.select(*key, F.explode("bet_ids").alias("bet_id"))
    return exploded.groupBy(*key).agg(F.count_distinct("bet_id").alias(out))


def estimated_bets_by(rollup: DataFrame, key: Sequence[str], out: str = "bets",
                      sketch: SketchSettings = SketchSettings()) -> DataFrame:
    """Estimated distinct bets of a sketch rollup, grouped by ``key``."""
    return rollup.groupBy(*key).agg(
        F.theta_sketch_estimate(F.theta_union_agg("bet_sketch", sketch.lg_nom_entries))
        .cast("long")
        .alias(out)
    )


def stored_rollup(rollup: DataFrame, span) -> DataFrame:
    """Rows of a stored rollup (partitioned by ``day``) whose minute lies in
    ``span``; the ``day`` predicate prunes partitions, the ``minute`` range
    skips row groups."""
    days = f"day >= DATE '{span.start.date().isoformat()}' AND day <= DATE '{span.end.date().isoformat()}'"
    return rollup.where(days).where(span.contains("minute"))


def rollup_bet_rows(rollup: DataFrame) -> DataFrame:
    """One row per bet id held by an exact rollup row: ``game_type, game_id,
    casino_id, bet_id, created_at`` (the minute stands in for the creation
    time, which is exact for minute-aligned windows)."""
    return rollup.select("game_type", "game_id", "casino_id", F.explode("bet_ids").alias("bet_id"),
                         F.col("minute").alias("created_at"))


def rollup_backfill(existing: DataFrame, feed: DataFrame, as_of: datetime | str,
                    lookback: timedelta = timedelta(days=2)) -> DataFrame:
    """Partial rollup rows that fill ``[as_of - lookback, floor_minute(as_of))``.

    Append them to ``existing``; since rows merge by id-set union, the
    overlap with rows the live ingestion already wrote counts once and a
    second backfill changes no count.
    """
    end = floor_time(as_utc(as_of), timedelta(minutes=1))
    start = as_utc(as_of) - lookback
    rows = minute_rollup(feed.where(in_range("created_at", start, end)))
    return rows.select(*existing.columns)


def rollup_retention(rollup: DataFrame, as_of: datetime | str, ttl: timedelta = timedelta(days=8)) -> DataFrame:
    """Rows whose ``minute + ttl`` is after ``as_of``: the unexpired part.

    The filter is on ``minute`` and on ``day`` (the partition column) so
    expired day partitions are pruned rather than read.
    """
    cutoff = as_utc(as_of) - ttl
    return rollup.where(
        (F.col("day") >= F.lit(cutoff.date())) & (F.col("minute") > F.lit(cutoff))
    )


def player_bucket_rollup(slots: DataFrame, casinos: DataFrame, currencies: DataFrame,
                         bucket_seconds: int = 900) -> DataFrame:
    """Settled real-money slot totals per bucket x game x casino x player.

    Newest version of each bet first, then the settlement and real-money
    rules, so status and promo flags are those of the winning version.
    ``actions`` counts bets, zero stakes included.
    """
    latest = latest_versions(slots.withColumn("game_type", F.lit("slot")), ["game_type", "bet_id"])
    bets = settled_real_money(latest, casinos, currencies)
    return bets.groupBy(
        floor_to("created_at", bucket_seconds).alias("bucket"),
        "game_id",
        "casino_id",
        "player_id",
    ).agg(
        F.sum(F.coalesce("bet_eur", F.lit(0).cast("decimal(18,4)"))).alias("bet_eur"),
        F.sum(F.coalesce("win_eur", F.lit(0).cast("decimal(18,4)"))).alias("win_eur"),
        F.count(F.lit(1)).alias("actions"),
    )


def with_test_flag(df: DataFrame, casinos: DataFrame) -> DataFrame:
    """Add ``is_test``: the row's casino is currently a test casino."""
    test = test_casino_ids(casinos).withColumn("_test", F.lit(True))
    return df.join(test, "casino_id", "left").withColumn(
        "is_test", F.coalesce(F.col("_test"), F.lit(False))
    ).drop("_test")


def is_promo(col: str = "free_spins") -> Column:
    """A promotional (free-round) bet: ``free_spins`` other than NULL, '' or '0'."""
    return F.col(col).isNotNull() & ~F.col(col).isin(list(REAL_MONEY_FREE_SPINS))


def is_settled(col: str = "status") -> Column:
    return F.col(col).isin(list(SETTLED_STATUSES))


def daily_rollup(feed: DataFrame, casinos: DataFrame) -> DataFrame:
    """Bets and settled EUR per day x feed x game x test flag x promo flag.

    Each bet counts once, by its newest version, on the UTC date it was
    created; stakes and wins are summed over settled bets only.
    """
    latest = placed_bets(latest_versions(feed, ["game_type", "bet_id"]))
    flagged = with_test_flag(latest, casinos)
    zero = F.lit(0).cast("decimal(28,4)")
    return flagged.groupBy(
        utc_date("created_at").alias("day"),
        "game_type",
        "game_id",
        "is_test",
        is_promo().alias("is_promo"),
    ).agg(
        F.count(F.lit(1)).alias("bets"),
        F.coalesce(F.sum(F.when(is_settled(), F.coalesce("bet_eur", F.lit(0).cast("decimal(18,4)")))), zero)
        .alias("bet_eur"),
        F.coalesce(F.sum(F.when(is_settled(), F.coalesce("win_eur", F.lit(0).cast("decimal(18,4)")))), zero)
        .alias("win_eur"),
    )


BUCKET_KEY = ["bucket", "game_id", "casino_id", "player_id"]
DAILY_KEY = ["day", "game_type", "game_id", "is_test", "is_promo"]


def bucket_contribution(bucket_seconds: int = 900) -> dict[str, Column]:
    """What a settled real-money bet adds to the player buckets."""
    return {
        "bucket": floor_to("created_at", bucket_seconds),
        "game_id": F.col("game_id"),
        "casino_id": F.coalesce("casino_id", F.lit("")),
        "player_id": F.coalesce("player_id", F.lit("")),
        "currency": F.col("currency"),
        "bet_eur": F.col("bet_eur"),
        "win_eur": F.col("win_eur"),
    }


def daily_contribution() -> dict[str, Column]:
    """What a placed bet adds to the daily rollup: its money only once settled."""
    return {
        "day": utc_date("created_at"),
        "game_type": F.col("game_type"),
        "game_id": F.col("game_id"),
        "casino_id": F.col("casino_id"),
        "is_promo": is_promo(),
        "bet_eur": F.when(is_settled(), F.col("bet_eur")),
        "win_eur": F.when(is_settled(), F.col("win_eur")),
    }


def sum_changes(changes: DataFrame, key: Sequence[str], count: str) -> DataFrame:
    """Signed bets and money per ``key``. A key whose changes cancel out stays
    out, unless money remains."""
    zero = F.lit(0).cast("decimal(18,4)")
    sums = changes.groupBy(*key).agg(
        F.sum("sign").alias(count),
        *[F.sum(F.when(F.col("sign") > 0, F.coalesce(c, zero)).otherwise(-F.coalesce(c, zero))).cast("decimal(28,4)")
          .alias(c) for c in ("bet_eur", "win_eur")],
    )
    return sums.where((F.col(count) != 0) | (F.col("bet_eur") != 0) | (F.col("win_eur") != 0))


def merge_changes(changes: DataFrame, key: Sequence[str], count: str) -> DataFrame:
    """Totals per ``key`` of summed changes; a key without bets is gone."""
    sums = changes.groupBy(*key).agg(*[F.sum(c).alias(c) for c in ("bet_eur", "win_eur", count)])
    return sums.where(F.col(count) != 0)
