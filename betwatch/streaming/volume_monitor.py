"""The rollup volume alert evaluated continuously, as a fed monitor sees it.

Each micro-batch appends its placed rows to a minute rollup that also keys
rows by their arrival tick (so a bet's first arrival is known), then
evaluates every 5-minute tick that has closed since the previous batch: a
tick ``T`` is closed once each feed has brought a row that arrived after
``T``, so all rows that had arrived by ``T`` are in, also those of a feed that
is read later than the other. The evaluation counts only bets
that had arrived by each tick (difference arrays over the ticks, see
``operators.backtest.arrival_series``) and appends one result per tick.

Progress is stored by micro-batch (see ``streaming.progress``), so a replayed
batch recomputes the same ticks instead of skipping or repeating any.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from betwatch.config import LIVE, SLOT, TOTAL_GAME_TYPE, VolumeRule
from betwatch.functions.expr import minute_of, number_label, ts_sql, utc_date
from betwatch.operators.backtest import arrival_series
from betwatch.operators.feed import exclude_test_casinos, placed_bets, with_game_name
from betwatch.operators.volume import score_volume
from betwatch.streaming.progress import FeedProgress, read_by_all

TICK_S = 300
RESULT_SCHEMA = T.StructType(
    [
        T.StructField("tick", T.TimestampType()),
        T.StructField("game_id", T.StringType()),
        T.StructField("game_name", T.StringType()),
        T.StructField("game_type", T.StringType()),
        T.StructField("threshold_pct", T.StringType()),
        T.StructField("pct_of_baseline", T.DoubleType()),
    ]
)


def _write(df: DataFrame, path: str, partition: list[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition)
        .parquet(path)
    )


def _last_closed(read_to: dict[str, int], feeds: Sequence[str], patience: timedelta | None) -> int | None:
    """The newest tick by which all rows of all feeds are in."""
    seen = read_by_all(read_to, feeds, patience)
    return None if seen is None else -(-seen // (TICK_S * 1_000_000)) - 1


def arrival_rollup(batch: DataFrame) -> DataFrame:
    """Partial minute rollup of placed rows, keyed also by arrival tick."""
    rows = placed_bets(batch)
    arrival = F.ceil(F.unix_micros("synced_at") / (TICK_S * 1_000_000)).cast("long")
    out = rows.groupBy(
        minute_of("created_at").alias("minute"), "game_type", "game_id",
        F.coalesce("casino_id", F.lit("")).alias("casino_id"), arrival.alias("arrival"),
    ).agg(F.array_sort(F.collect_set("bet_id")).alias("bet_ids"))
    return out.withColumn("day", utc_date("minute"))


def evaluate_ticks(spark: SparkSession, state: DataFrame, casinos: DataFrame, names: DataFrame, first_tick: int,
                   last_tick: int, rule: VolumeRule = VolumeRule()) -> DataFrame:
    """Alert rows at ticks ``first_tick .. last_tick`` from the arrival rollup."""
    reach = int((rule.lag + rule.gap + rule.baseline_span + 2 * rule.bucket).total_seconds())
    lo = datetime.fromtimestamp(first_tick * TICK_S - reach, tz=timezone.utc)
    hi = datetime.fromtimestamp(last_tick * TICK_S, tz=timezone.utc)
    rows = state.where(f"day >= DATE '{lo.date().isoformat()}' AND day <= DATE '{hi.date().isoformat()}'")
    rows = rows.where(f"minute >= {ts_sql(lo)} AND minute < {ts_sql(hi)}")
    rows = exclude_test_casinos(rows, casinos)
    bets = rows.select("game_type", "game_id", "minute", "arrival", F.explode("bet_ids").alias("bet_id"))
    bets = bets.groupBy("game_type", "game_id", "bet_id").agg(
        F.min("minute").alias("created_at"),
        F.timestamp_seconds(F.min("arrival") * TICK_S).alias("visible_at"),
    )
    series = arrival_series(bets, F.lit(first_tick), F.lit(last_tick), TICK_S, rule)
    hits = score_volume(series, rule).where("breach")
    if rule.excluded_games:
        hits = hits.where((F.col("game_type") == TOTAL_GAME_TYPE) | ~F.col("game_id").isin(list(rule.excluded_games)))
    return with_game_name(hits, names).select(
        "tick", "game_id", "game_name", "game_type",
        number_label(F.col("threshold")).alias("threshold_pct"), "pct_of_baseline",
    )


def stream_volume_monitor(feed: DataFrame, casinos: DataFrame, names: DataFrame, home: str, first_tick: int,
                          end_tick: int | None = None, rule: VolumeRule = VolumeRule(),
                          feeds: Sequence[str] = (SLOT, LIVE), patience: timedelta | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Start the monitor over a stream of ``feeds`` (tagged ``game_type``).

    Ticks are multiples of 5 minutes since the epoch (indexes ``k``);
    ``first_tick`` and ``end_tick`` bound them to ``[first_tick, end_tick)``.
    A monitor of live feeds needs ``patience``: how long one feed may bring
    nothing before ticks are evaluated without it. Without it, ticks wait.
    State, progress, results and the checkpoint live below ``home``.
    """
    progress = FeedProgress(f"{home}/progress")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _write(arrival_rollup(batch).withColumn("batch", F.lit(int(batch_id))), f"{home}/state", ["day", "batch"])
        done, closed = [_last_closed(read_to, feeds, patience) for read_to in progress.advance(batch, batch_id)]
        lo = first_tick if done is None else max(first_tick, done + 1)
        if closed is None:
            return
        hi = closed if end_tick is None else min(closed, end_tick - 1)
        if lo <= hi:
            res = evaluate_ticks(spark, spark.read.parquet(f"{home}/state"), casinos, names, lo, hi, rule)
            _write(res.withColumn("batch", F.lit(int(batch_id))), f"{home}/out", ["batch"])

    w = feed.writeStream.option("checkpointLocation", f"{home}/checkpoint")
    if available_now:
        w = w.trigger(availableNow=True)
    return w.foreachBatch(write).start()


def open_ticks(spark: SparkSession, casinos: DataFrame, names: DataFrame, home: str, first_tick: int, end_tick: int,
               rule: VolumeRule = VolumeRule(), feeds: Sequence[str] = (SLOT, LIVE),
               patience: timedelta | None = None) -> DataFrame:
    """Alert rows of the ticks before ``end_tick`` that still wait for rows,
    once the feeds have ended and none will come."""
    done = _last_closed(FeedProgress(f"{home}/progress").latest(spark), feeds, patience)
    lo = first_tick if done is None else max(first_tick, done + 1)
    if lo >= end_tick:
        return spark.createDataFrame([], RESULT_SCHEMA)
    return evaluate_ticks(spark, spark.read.parquet(f"{home}/state"), casinos, names, lo, end_tick - 1, rule)


def read_results(spark: SparkSession, home: str) -> DataFrame:
    """Every tick's alert rows emitted so far."""
    try:
        stored = T.StructType(RESULT_SCHEMA.fields + [T.StructField("batch", T.LongType())])
        return spark.read.schema(stored).parquet(f"{home}/out").drop("batch")
    except AnalysisException:
        return spark.createDataFrame([], RESULT_SCHEMA)
