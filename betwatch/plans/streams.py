"""Streaming jobs run over a folder of feed files until it is drained.

Each function starts the stream with an ``availableNow`` trigger, waits for
it and returns the table it maintains. The checkpoint and output live in a
folder derived from the job and the source folder, so running a job again
on the same source resumes from its checkpoint and changes nothing.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from betwatch.config import DEFAULT_AS_OF, VolumeRule
from betwatch.functions.expr import as_utc
from betwatch.sources import ingest as I
from betwatch.sources.tables import Tables
from betwatch.streaming import alert_state as S
from betwatch.streaming import jobs as J
from betwatch.streaming import volume_monitor as V
from betwatch.streaming.rollup_table import RollupTable
from betwatch.streaming.sources import sample_stream, stream_home, tagged_feeds


def _feeds(spark: SparkSession, data_dir: str, tag: str = "game_type") -> DataFrame:
    return tagged_feeds(sample_stream(spark, data_dir, "slot_actions"), sample_stream(spark, data_dir, "live_bets"),
                        tag)


def stream_minute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute rollup kept current from both feeds read as streams."""
    home = stream_home(spark, "stream_minute_rollup", data_dir)
    J.stream_minute_rollup(_feeds(spark, data_dir), f"{home}/table", f"{home}/checkpoint").awaitTermination()
    return J.read_stream_rollup(spark, f"{home}/table").select(
        "minute", "game_type", "game_id", "casino_id", "bets", "day"
    )


def stream_rollup_upkeep(spark: SparkSession, data_dir: str, as_of: datetime | str = DEFAULT_AS_OF,
                         ttl: timedelta = timedelta(days=8)) -> DataFrame:
    """Minute rollup of approximate bet counts kept current from both feeds
    read as streams: one row per key, and no minutes older than ``ttl``."""
    home = stream_home(spark, "stream_rollup_upkeep", data_dir, as_of, ttl)
    table = RollupTable(spark, f"{home}/table", ttl)
    J.stream_rollup_upkeep(_feeds(spark, data_dir), table, f"{home}/checkpoint", as_of).awaitTermination()
    table.merge(as_of)
    return table.read().select("minute", "game_type", "game_id", "casino_id", "bets", "day")


def stream_missing_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six missing-dimension checks per closed minute, from the streams."""
    t = Tables(spark, data_dir)
    home = stream_home(spark, "stream_missing_rate", data_dir)
    J.stream_missing_rate(_feeds(spark, data_dir, "feed_type"), t.casinos, t.currencies, t.games,
                          home).awaitTermination()
    return J.read_missing_rate(spark, home, ended=True)


def stream_ingest_bet_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised, day-partitioned bet table fed continuously."""
    home = stream_home(spark, "stream_ingest_bet_feed", data_dir)
    J.stream_ingest(_feeds(spark, data_dir), f"{home}/bets", f"{home}/checkpoint").awaitTermination()
    return I.read_accepted(spark, f"{home}/bets")


def stream_bet_state_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per bet, its newest version, kept current from the streams."""
    home = stream_home(spark, "stream_bet_state_merge", data_dir)
    J.stream_bet_state(_feeds(spark, data_dir), f"{home}/table", f"{home}/checkpoint").awaitTermination()
    return J.read_bet_state(spark, f"{home}/table")


def stream_player_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settled real-money player buckets kept current from the slot stream."""
    t = Tables(spark, data_dir)
    home = stream_home(spark, "stream_player_buckets", data_dir)
    J.stream_player_buckets(sample_stream(spark, data_dir, "slot_actions"), f"{home}/table",
                            f"{home}/checkpoint").awaitTermination()
    return J.read_player_buckets(spark, f"{home}/table", t.casinos, t.currencies).select(
        "bucket", "game_id", "casino_id", "player_id",
        F.col("bet_eur").cast("decimal(28,4)"), F.col("win_eur").cast("decimal(28,4)"), "actions",
    )


def stream_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bet and money rollup kept current from both streams."""
    t = Tables(spark, data_dir)
    home = stream_home(spark, "stream_daily_rollup", data_dir)
    J.stream_daily_rollup(_feeds(spark, data_dir), f"{home}/table", f"{home}/checkpoint").awaitTermination()
    return J.read_daily_rollup(spark, f"{home}/table", t.casinos).select(
        "day", "game_type", "game_id", "is_test", "is_promo", "bets",
        F.col("bet_eur").cast("decimal(28,4)"), F.col("win_eur").cast("decimal(28,4)"),
    )


def stream_alert_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert states computed incrementally as results and ticks arrive."""
    t = Tables(spark, data_dir)
    home = stream_home(spark, "stream_alert_states", data_dir)
    results = S.evaluation_stream(sample_stream(spark, data_dir, "rule_rows"),
                                  sample_stream(spark, data_dir, "rule_evals"))
    S.stream_alert_states(results, t.alert_rules, home).awaitTermination()
    return S.read_states(spark, home).select("rule_name", "labels", "eval_ts", "state", "value")


def stream_volume_drop(spark: SparkSession, data_dir: str, start: datetime | str | None = None,
                       end: datetime | str | None = None, excluded_games: tuple[str, ...] = ()) -> DataFrame:
    """The rollup volume alert evaluated every 5 minutes by a stream over both
    feeds, on the data that had arrived by each tick.

    Ticks lie in ``[start, end)``, by default the span of the feed's creation
    times.
    """
    t = Tables(spark, data_dir)
    span = tagged_feeds(t.slot_actions, t.live_bets).agg(
        F.min(F.unix_seconds("created_at")).alias("lo"), F.max(F.unix_seconds("created_at")).alias("hi")
    ).first()
    if span.lo is None:
        return spark.createDataFrame([], V.RESULT_SCHEMA)
    first = span.lo // V.TICK_S if start is None else math.ceil(as_utc(start).timestamp() / V.TICK_S)
    stop = span.hi // V.TICK_S + 1 if end is None else math.ceil(as_utc(end).timestamp() / V.TICK_S)
    rule = VolumeRule(excluded_games=tuple(excluded_games))
    home = stream_home(spark, "stream_volume_drop", data_dir, start, end, sorted(excluded_games))
    V.stream_volume_monitor(_feeds(spark, data_dir), t.casinos, t.game_names, home, first, stop,
                            rule).awaitTermination()
    return V.read_results(spark, home).unionByName(
        V.open_ticks(spark, t.casinos, t.game_names, home, first, stop, rule))
