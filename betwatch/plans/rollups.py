"""Rollup jobs: build, extend, compact and expire the pre-aggregated tables,
writing each below the shared folder partitioned by day."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from betwatch.config import DEFAULT_AS_OF
from betwatch.functions.expr import floor_time, hour_of, utc_date
from betwatch.operators.feed import TimeRange, bet_feed
from betwatch.operators import rollups as R
from betwatch.sources.storage import job_dir
from betwatch.sources.tables import Tables

STORED = ("minute timestamp, game_type string, game_id string, casino_id string, bet_ids array<string>, bets long, "
          "first_at timestamp, day date")
ROLLUP_COLUMNS = ["minute", "game_type", "game_id", "casino_id", "bets", "day"]
FEED_COLUMNS = ["bet_id", "created_at", "synced_at", "game_id", "casino_id", "bet_size"]


def rollup_path(spark: SparkSession, job: str, data_dir: str) -> str:
    """Where the rollup job named ``job`` stores its table for the feeds of ``data_dir``."""
    return f"{job_dir(spark, job, data_dir)}/table"


def write_rollup(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a rollup partitioned by day and sorted by its grain within files,
    so Parquet min/max statistics skip row groups on time-range reads."""
    (
        df.repartitionByRange("minute")
        .sortWithinPartitions(*R.ROLLUP_KEY)
        .write.mode(mode)
        .option("partitionOverwriteMode", "static")
        .partitionBy("day")
        .parquet(path)
    )


def _files_state(spark: SparkSession, *paths: str) -> str:
    """Number, size and last change of the files below ``paths``; their contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    return str(tuple(files.agg(F.count("path"), F.sum("length"), F.unix_micros(F.max("modificationTime"))).first()))


def kept_rollup(t: Tables, span: TimeRange) -> DataFrame:
    """The minute rollup of the days that ``span`` touches. It is stored below
    the shared folder by the first job that needs it and built anew only when
    the feeds' files have changed."""
    feeds = [t.path("slot_actions"), t.path("live_bets")]
    days = TimeRange(floor_time(span.start, timedelta(days=1)), floor_time(span.end, timedelta(days=1)) + timedelta(days=1))
    home = job_dir(t.spark, "kept_rollup", feeds, days.start, days.end)
    state = _files_state(t.spark, *feeds)
    try:
        kept = [r["state"] for r in t.spark.read.schema("state string").parquet(f"{home}/built_from").collect()]
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        kept = []
    if kept != [state]:
        feed = bet_feed(t.slot_actions, t.live_bets, FEED_COLUMNS)
        write_rollup(R.minute_rollup(feed.where(days.contains("created_at"))), f"{home}/table")
        built_from = t.spark.createDataFrame([(state,)], "state string")
        built_from.write.mode("overwrite").parquet(f"{home}/built_from")
    return t.spark.read.schema(STORED).parquet(f"{home}/table")


def minute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate-proof bets per minute x feed x game x casino, stored with the
    exact id set of every row."""
    t = Tables(spark, data_dir)
    path = rollup_path(spark, "minute_rollup", data_dir)
    write_rollup(R.minute_rollup(bet_feed(t.slot_actions, t.live_bets, FEED_COLUMNS)), path)
    return spark.read.parquet(path).select(*ROLLUP_COLUMNS)


def minute_rollup_sketch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The minute rollup with a theta sketch per row instead of the id set."""
    t = Tables(spark, data_dir)
    path = rollup_path(spark, "minute_rollup_sketch", data_dir)
    write_rollup(R.minute_rollup_sketch(bet_feed(t.slot_actions, t.live_bets, FEED_COLUMNS)), path)
    return spark.read.parquet(path).select(*ROLLUP_COLUMNS)


def append_backfill(spark: SparkSession, rollup_path: str, feed: DataFrame, as_of: datetime | str,
                    lookback: timedelta = timedelta(days=2)) -> DataFrame:
    """Append backfill rows to the rollup at ``rollup_path`` and return the
    merged rollup (one row per key, id sets unioned)."""
    existing = spark.read.parquet(rollup_path)
    rows = R.rollup_backfill(existing, feed, as_of, lookback)
    write_rollup(rows, rollup_path, mode="append")
    return R.merge_partial_rollup(spark.read.parquet(rollup_path)).select(*ROLLUP_COLUMNS)


def compact_hourly(spark: SparkSession, partial_path: str, out_path: str) -> DataFrame:
    """Merge partial minute rows into hourly distinct bets per feed x game,
    written to a new location; a bet in several partial rows counts once."""
    partials = spark.read.parquet(partial_path).withColumn("hour", hour_of("minute"))
    hourly = R.distinct_bets_by(partials, ["hour", "game_type", "game_id"])
    hourly = hourly.withColumn("bets", F.col("bets").cast("long"))
    hourly.withColumn("day", utc_date("hour")).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("day").parquet(out_path)
    return spark.read.parquet(out_path).select("hour", "game_type", "game_id", "bets")


def rollup_retention(spark: SparkSession, data_dir: str, as_of: datetime | str = DEFAULT_AS_OF,
                     ttl: timedelta = timedelta(days=8)) -> DataFrame:
    """Drop rollup rows past the time to live and rewrite the rest
    partitioned by day, sorted by minute, feed, game and casino.

    The rollup of the feed is written as the current table; the retained
    rows go to a new location, so expired day partitions are simply not
    carried over.
    """
    t = Tables(spark, data_dir)
    base = job_dir(spark, "rollup_retention", data_dir)
    current = f"{base}/current"
    write_rollup(R.minute_rollup(bet_feed(t.slot_actions, t.live_bets, FEED_COLUMNS)), current)
    kept = f"{base}/retained"
    write_rollup(R.rollup_retention(spark.read.parquet(current), as_of, ttl), kept)
    return spark.read.parquet(kept).select(*ROLLUP_COLUMNS)


def player_bucket_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settled real-money slot totals per 15 minutes x game x casino x player,
    written partitioned by day."""
    t = Tables(spark, data_dir)
    path = rollup_path(spark, "player_bucket_rollup", data_dir)
    buckets = R.player_bucket_rollup(t.slot_actions, t.casinos, t.currencies)
    buckets.withColumn("day", utc_date("bucket")).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("day").parquet(path)
    return spark.read.parquet(path).select(
        "bucket", "game_id", "casino_id", "player_id",
        F.col("bet_eur").cast("decimal(28,4)"), F.col("win_eur").cast("decimal(28,4)"), "actions",
    )


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bets and settled EUR per day x feed x game x test x promo flag.

    A rerun replaces the whole table of its source, so days that no longer
    have rows are gone.
    """
    t = Tables(spark, data_dir)
    path = rollup_path(spark, "daily_rollup", data_dir)
    feed = bet_feed(t.slot_actions, t.live_bets,
                    ["bet_id", "version", "created_at", "game_id", "casino_id", "bet_size", "bet_eur", "win_eur",
                     "status", "free_spins"])
    daily = R.daily_rollup(feed, t.casinos)
    daily.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("day").parquet(path)
    return spark.read.parquet(path).select(
        "day", "game_type", "game_id", "is_test", "is_promo", "bets",
        F.col("bet_eur").cast("decimal(28,4)"), F.col("win_eur").cast("decimal(28,4)"),
    )
