"""Bet-volume drop: is a game, or the platform, far below its usual rate?

The current window is the last complete quarter hour; the baseline is the
24 hours that end one hour before it, divided by 96 quarters. Counting comes
in three flavours that differ on re-inserted rows:

* raw      - every row version counts (the raw-feed query);
* exact    - distinct bet ids, merged from the exact minute rollup;
* sketch   - distinct bet ids estimated from the theta-sketch rollup.

All three produce per-game ``cur_bets`` / ``base_bets`` counts that
:func:`score_volume` turns into the alert result.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from betwatch.config import TOTAL_GAME_ID, TOTAL_GAME_TYPE, VolumeRule
from betwatch.functions.expr import half_even_ratio, number_label
from betwatch.operators.feed import (
    TimeRange,
    exclude_test_casinos,
    placed_bets,
    trailing_window,
    with_game_name,
)
from betwatch.operators.rollups import distinct_bets_by, estimated_bets_by

GAME_KEY = ["game_type", "game_id"]


@dataclass(frozen=True)
class VolumeWindows:
    current: TimeRange
    baseline: TimeRange

    @property
    def span(self) -> TimeRange:
        return self.baseline.cover(self.current)


def volume_windows(as_of: datetime | str, rule: VolumeRule = VolumeRule()) -> VolumeWindows:
    """Current quarter ``[end - 15m, end)`` and baseline ``[end - 25h15m, end - 1h15m)``."""
    cur = trailing_window(as_of, rule.bucket, rule.bucket, rule.lag)
    base_end = cur.start - rule.gap
    return VolumeWindows(cur, TimeRange(base_end - rule.baseline_span, base_end))


def volume_counts_raw(feed: DataFrame, casinos: DataFrame, w: VolumeWindows) -> DataFrame:
    """Row counts per feed x game in the current and baseline windows.

    One pass with two conditional counts; every version and repeat counts.
    The scan reads only the span of both windows.
    """
    rows = placed_bets(feed.where(w.span.contains("created_at")))
    rows = exclude_test_casinos(rows, casinos)
    return rows.groupBy(*GAME_KEY).agg(
        F.count_if(w.current.contains("created_at")).alias("cur_bets"),
        F.count_if(w.baseline.contains("created_at")).alias("base_bets"),
    )


def _window_tag(w: VolumeWindows, col: str = "minute"):
    return F.when(w.current.contains(col), F.lit("cur")).when(w.baseline.contains(col), F.lit("base"))


def _pivot_counts(tagged: DataFrame) -> DataFrame:
    return tagged.groupBy(*GAME_KEY).agg(
        F.coalesce(F.sum(F.when(F.col("win") == "cur", F.col("n"))), F.lit(0)).cast("long").alias("cur_bets"),
        F.coalesce(F.sum(F.when(F.col("win") == "base", F.col("n"))), F.lit(0)).cast("long").alias("base_bets"),
    )


def volume_counts_rollup(rollup: DataFrame, casinos: DataFrame, w: VolumeWindows) -> DataFrame:
    """Distinct-bet counts per feed x game merged from the exact minute rollup."""
    rows = exclude_test_casinos(rollup.where(w.span.contains("minute")), casinos)
    tagged = rows.withColumn("win", _window_tag(w)).where(F.col("win").isNotNull())
    counts = distinct_bets_by(tagged, [*GAME_KEY, "win"], out="n")
    return _pivot_counts(counts)


def volume_counts_sketch(rollup: DataFrame, casinos: DataFrame, w: VolumeWindows) -> DataFrame:
    """Estimated distinct-bet counts per feed x game from the sketch rollup."""
    rows = exclude_test_casinos(rollup.where(w.span.contains("minute")), casinos)
    tagged = rows.withColumn("win", _window_tag(w)).where(F.col("win").isNotNull())
    counts = estimated_bets_by(tagged, [*GAME_KEY, "win"], out="n")
    return _pivot_counts(counts)


def with_platform_total(counts: DataFrame) -> DataFrame:
    """Per-game counts plus an ``('all', 'ALL_GAMES')`` row summing every game.

    Every game's row is added to its own sum and to the total in one more
    aggregation over a row per game, so the bets are read and counted once.
    """
    sums = ["cur_bets", "base_bets"]
    total = F.struct(F.lit(TOTAL_GAME_TYPE).alias("game_type"), F.lit(TOTAL_GAME_ID).alias("game_id"), *sums)
    both = counts.select(F.inline(F.array(F.struct(*GAME_KEY, *sums), total)))
    return both.groupBy(*GAME_KEY).agg(*[F.sum(c).cast("long").alias(c) for c in sums])


def score_volume(counts: DataFrame, rule: VolumeRule = VolumeRule()) -> DataFrame:
    """Add ``baseline``, ``pct_of_baseline``, ``passes_gate`` and ``breach``.

    ``baseline = base_bets / 96``. The gate and the breach test are exact
    integer comparisons on the unrounded ratio; ``pct_of_baseline`` is the
    ratio rounded half to even to one decimal (NULL without a baseline).
    """
    buckets = rule.baseline_buckets
    threshold = (
        f"CASE WHEN game_type = '{TOTAL_GAME_TYPE}' THEN {rule.total_threshold_pct}D "
        f"ELSE {rule.game_threshold_pct}D END"
    )
    gate = f"base_bets >= {rule.min_baseline * buckets}D"
    return counts.select(
        "*",
        F.expr(f"base_bets / {float(buckets)}D").alias("baseline"),
        half_even_ratio(f"cur_bets * {100 * buckets}", "base_bets", 1).alias("pct_of_baseline"),
        F.expr(gate).alias("passes_gate"),
        F.expr(threshold).alias("threshold"),
        F.expr(f"({gate}) AND CAST(cur_bets AS DOUBLE) * {100.0 * buckets}D < ({threshold}) * base_bets").alias(
            "breach"
        ),
    )


def monitored_breaches(scored: DataFrame, rule: VolumeRule = VolumeRule()) -> DataFrame:
    """Breaches of the platform total and of games that are not excluded.

    One filter for both: with a branch each, Spark would count the bets again
    for every branch."""
    breaches = scored.where("breach")
    if not rule.excluded_games:
        return breaches
    return breaches.where((F.col("game_type") == TOTAL_GAME_TYPE) | ~F.col("game_id").isin(list(rule.excluded_games)))


def volume_alert(counts: DataFrame, names: DataFrame, rule: VolumeRule = VolumeRule(),
                 limit: int | None = None) -> DataFrame:
    """The volume alert result: breaching games and total, lowest first.

    Excluded games leave the detail rows but stay in the total. Ties are
    broken by ``game_type, game_id``. ``limit`` defaults to the rule's 500;
    pass 0 for no cap.
    """
    hits = monitored_breaches(score_volume(with_platform_total(counts), rule), rule)
    out = with_game_name(hits, names).select(
        "game_id",
        "game_name",
        "game_type",
        number_label(F.col("threshold")).alias("threshold_pct"),
        "pct_of_baseline",
    )
    out = out.orderBy("pct_of_baseline", "game_type", "game_id")
    n = rule.limit if limit is None else limit
    return out.limit(n) if n else out


def volume_report(counts: DataFrame, names: DataFrame, rule: VolumeRule = VolumeRule()) -> DataFrame:
    """Every game's current quarter against its baseline, for a dashboard."""
    scored = score_volume(with_platform_total(counts), rule)
    scored = scored.where((F.col("cur_bets") > 0) | (F.col("base_bets") > 0))
    return with_game_name(scored, names).select(
        "game_type",
        "game_id",
        "game_name",
        F.col("cur_bets").alias("current_bets"),
        "baseline",
        "pct_of_baseline",
        "passes_gate",
    )
