"""Volume-drop jobs: the alert on raw rows, on the rollup, on sketches, and
the dashboard report."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from betwatch.config import DEFAULT_AS_OF, VolumeRule
from betwatch.operators.feed import bet_feed
from betwatch.operators.rollups import minute_rollup_sketch, stored_rollup
from betwatch.operators.volume import (
    volume_alert,
    volume_counts_raw,
    volume_counts_rollup,
    volume_counts_sketch,
    volume_report,
    volume_windows,
)
from betwatch.plans.rollups import kept_rollup
from betwatch.sources.storage import job_dir
from betwatch.sources.tables import Tables

FEED_COLUMNS = ["bet_id", "created_at", "synced_at", "game_id", "casino_id", "bet_size"]


def _feed(t: Tables) -> DataFrame:
    return bet_feed(t.slot_actions, t.live_bets, FEED_COLUMNS)


def volume_drop_raw(spark: SparkSession, data_dir: str, as_of: datetime | str = DEFAULT_AS_OF,
                    excluded_games: tuple[str, ...] = ()) -> DataFrame:
    """Games and platform total far below their daily mean, counting raw rows.

    Both feeds are read in one job; every row version counts.
    """
    t = Tables(spark, data_dir)
    rule = VolumeRule(excluded_games=tuple(excluded_games))
    w = volume_windows(as_of, rule)
    counts = volume_counts_raw(_feed(t), t.casinos, w)
    return volume_alert(counts, t.game_names, rule)


def _rollup(t: Tables, span, rollup_path: str | None) -> DataFrame:
    """The exact minute rollup over ``span``: the stored table at
    ``rollup_path``, which a stream or nightly loads keep current, or else the
    one kept for the feeds' files."""
    stored = t.spark.read.parquet(rollup_path) if rollup_path else kept_rollup(t, span)
    return stored_rollup(stored, span)


def volume_drop_rollup(spark: SparkSession, data_dir: str, as_of: datetime | str = DEFAULT_AS_OF,
                       excluded_games: tuple[str, ...] = (), rollup_path: str | None = None) -> DataFrame:
    """The volume rule on the exact minute rollup: a bet counts once.

    The alert reads only the id sets of a stored rollup. ``rollup_path`` names
    one that is kept current as bets arrive (see the minute-rollup jobs).
    Without it, that of the days in question is stored first, and again
    whenever the feeds' files have changed.
    """
    t = Tables(spark, data_dir)
    rule = VolumeRule(excluded_games=tuple(excluded_games))
    w = volume_windows(as_of, rule)
    rollup = _rollup(t, w.span, rollup_path)
    counts = volume_counts_rollup(rollup, t.casinos, w)
    return volume_alert(counts, t.game_names, rule)


def volume_drop_sketch(spark: SparkSession, data_dir: str, as_of: datetime | str = DEFAULT_AS_OF,
                       excluded_games: tuple[str, ...] = (), rollup: DataFrame | None = None) -> DataFrame:
    """The volume rule on stored theta sketches, the cheap form.

    ``rollup`` is a stored sketch rollup, such as the one that
    ``streaming.rollup_table`` keeps current. Without one, that of the
    windows' span is built and written below the shared folder first.
    """
    t = Tables(spark, data_dir)
    rule = VolumeRule(excluded_games=tuple(excluded_games))
    w = volume_windows(as_of, rule)
    if rollup is not None:
        return volume_alert(volume_counts_sketch(stored_rollup(rollup, w.span), t.casinos, w), t.game_names, rule)
    path = f"{job_dir(spark, 'volume_drop_sketch', data_dir, w.span)}/minute_sketches"
    sketches = minute_rollup_sketch(_feed(t).where(w.span.contains("created_at")))
    sketches.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("day").parquet(path)
    stored = spark.read.parquet(path)
    counts = volume_counts_sketch(stored, t.casinos, w)
    return volume_alert(counts, t.game_names, rule)


def volume_ratio_report(spark: SparkSession, data_dir: str, as_of: datetime | str = DEFAULT_AS_OF,
                        rollup_path: str | None = None) -> DataFrame:
    """Every game's last quarter hour against its daily mean, breaching or not."""
    t = Tables(spark, data_dir)
    rule = VolumeRule()
    w = volume_windows(as_of, rule)
    rollup = _rollup(t, w.span, rollup_path)
    counts = volume_counts_rollup(rollup, t.casinos, w)
    return volume_report(counts, t.game_names, rule)
