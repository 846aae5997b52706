"""Structured Streaming jobs that keep the monitoring tables current.

Every job is checkpointed, so a restart resumes where it stopped. Jobs that
maintain a table write each micro-batch with ``foreachBatch`` into a
partition named after the batch, using dynamic partition overwrite: if a
batch is processed again after a failure it replaces its own output instead
of adding to it. Tables whose rows change as newer bet versions arrive
(player buckets, daily rollup, bet state) are append-only logs of changes,
which their read functions merge.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from betwatch.config import SLOT
from betwatch.functions.expr import minute_of, utc_date
from betwatch.operators import rollups as R
from betwatch.operators.feed import exclude_play, exclude_test_casinos, is_placed, is_settled_real_money
from betwatch.operators.quality import ALL_FIELDS, quality_flags, rate_aggregates, rate_rows
from betwatch.sources import ingest as I
from betwatch.streaming.progress import FeedProgress
from betwatch.streaming.revisions import KEEP, signed_changes
from betwatch.streaming.rollup_table import RollupTable

BatchFn = Callable[[DataFrame, int], None]
GRACE = timedelta(minutes=2)


def _start(stream: DataFrame, checkpoint: str, fn: BatchFn | None = None, available_now: bool = True,
           name: str | None = None, **sink) -> StreamingQuery:
    w = stream.writeStream.option("checkpointLocation", checkpoint)
    if fn is not None:
        w = w.outputMode("update")
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    if fn is not None:
        return w.foreachBatch(fn).start()
    fmt = sink.pop("format", "parquet")
    mode = sink.pop("output_mode", "append")
    partition = sink.pop("partition_by", None)
    w = w.format(fmt).outputMode(mode)
    if partition:
        w = w.partitionBy(*partition)
    return w.start(sink.pop("path"))


def _overwrite_partitions(df: DataFrame, path: str, partition: list[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition)
        .parquet(path)
    )


# ---------------------------------------------------------------------------
# minute rollup
# ---------------------------------------------------------------------------


def stream_minute_rollup(feed: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each micro-batch's partial minute rollup (exact id sets).

    No lateness cutoff: a row of any age lands in its minute. The table is
    partitioned by day and batch; merging its partial rows by id-set union
    (:func:`read_stream_rollup`) counts each bet once, whatever the replays.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        partial = R.minute_rollup(batch).withColumn("batch", F.lit(int(batch_id)))
        _overwrite_partitions(partial, table, ["day", "batch"])

    return _start(feed, checkpoint, write, available_now)


def read_stream_rollup(spark, table: str) -> DataFrame:
    """The merged minute rollup: one row per key."""
    return R.merge_partial_rollup(spark.read.parquet(table).drop("batch"))


def stream_rollup_upkeep(feed: DataFrame, table: RollupTable, checkpoint: str, as_of: datetime | str | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Keep the stored rollup of approximate counts current, merged and free
    of expired days. Rows expire by ``as_of``, by default the time at which
    their micro-batch runs."""

    def write(batch: DataFrame, batch_id: int) -> None:
        table.append(batch, batch_id, as_of or datetime.now(timezone.utc))

    return _start(feed, checkpoint, write, available_now)


# ---------------------------------------------------------------------------
# missing-dimension checks per closed minute
# ---------------------------------------------------------------------------


def stream_missing_rate(feed: DataFrame, casinos: DataFrame, currencies: DataFrame, games: DataFrame, home: str,
                        grace: timedelta = GRACE, available_now: bool = True) -> StreamingQuery:
    """The six checks per minute and feed, each minute once it has closed.

    A row counts for its creation minute if it arrived within ``grace`` after
    the minute's end. A minute closes when its own feed has been read up to
    that time, so a feed that is read late or falls silent loses no row and
    does not hold the other one back. ``feed`` is tagged ``feed_type``, and
    each feed comes in order of arrival. Counts, progress, results and the
    checkpoint live below ``home``.
    """
    progress = FeedProgress(f"{home}/progress", "feed_type")

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("minute", minute_of("created_at"))
        rows = rows.where(F.unix_micros("synced_at") < _closing_us(grace))
        flagged = quality_flags(exclude_test_casinos(rows, casinos), casinos, currencies, games)
        counts = flagged.groupBy("minute", "feed_type").agg(*rate_aggregates()).withColumn("day", utc_date("minute"))
        _overwrite_partitions(counts.withColumn("batch", F.lit(int(batch_id))), f"{home}/counts", ["day", "batch"])
        before, now = progress.advance(batch, batch_id)
        closed = F.lit(False)
        for name, read_to in now.items():
            since = before.get(name)
            if since != read_to:
                fresh = _closing_us(grace) <= read_to
                closed |= (F.col("feed_type") == name) & (fresh if since is None else fresh & (_closing_us(grace) > since))
        stored = _stored_counts(batch.sparkSession, home)
        if before and set(before) == set(now):
            oldest = datetime.fromtimestamp(min(before.values()) / 1e6, timezone.utc) - grace - timedelta(minutes=1)
            stored = stored.where(F.col("day") >= F.lit(oldest.date()))
        _overwrite_partitions(_rates(stored.where(closed)).withColumn("batch", F.lit(int(batch_id))),
                              f"{home}/out", ["batch"])

    return _start(feed, f"{home}/checkpoint", write, available_now)


def _closing_us(grace: timedelta) -> Column:
    """When ``minute`` closes, in microseconds of arrival time."""
    return F.unix_micros("minute") + int((timedelta(minutes=1) + grace).total_seconds() * 1_000_000)


def _stored_counts(spark: SparkSession, home: str) -> DataFrame:
    counts = ", ".join(f"_h{i} long" for i in range(len(ALL_FIELDS)))
    schema = f"minute timestamp, feed_type string, _rows long, {counts}, day date, batch long"
    return spark.read.schema(schema).parquet(f"{home}/counts")


def _rates(counts: DataFrame) -> DataFrame:
    names = ["_rows", *[f"_h{i}" for i in range(len(ALL_FIELDS))]]
    merged = counts.groupBy("minute", "feed_type").agg(*[F.sum(n).alias(n) for n in names])
    return merged.select("minute", "feed_type", rate_rows(ALL_FIELDS))


def read_missing_rate(spark: SparkSession, home: str, ended: bool = False, grace: timedelta = GRACE) -> DataFrame:
    """Results of the closed minutes. ``ended`` says that no more rows will
    come, which closes the last minutes of each feed too."""
    out = spark.read.schema("minute timestamp, feed_type string, field string, null_pct double, batch long")
    results = out.parquet(f"{home}/out").drop("batch")
    if not ended:
        return results
    still_open = F.lit(False)
    for name, read_to in FeedProgress(f"{home}/progress", "feed_type").latest(spark).items():
        still_open |= (F.col("feed_type") == name) & (_closing_us(grace) > read_to)
    return results.unionByName(_rates(_stored_counts(spark, home).where(still_open)))


# ---------------------------------------------------------------------------
# ingestion
# ---------------------------------------------------------------------------


def stream_ingest(feed: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Normalise and quarantine rows continuously into the day-partitioned bet
    table. The file sink commits each batch exactly once."""
    out = I.split_accepted(feed).select(*I.NORMALISED_COLUMNS, "reason", "status_kind")
    return _start(out, checkpoint, None, available_now, path=table, partition_by=["status_kind", "day"])


# ---------------------------------------------------------------------------
# version-aware tables: bet state, player buckets, daily rollup
# ---------------------------------------------------------------------------


def _append_log(stream: DataFrame, table: str, checkpoint: str, available_now: bool,
                shape: Callable[[DataFrame], DataFrame]) -> StreamingQuery:
    """Append ``shape(batch)`` of every micro-batch to a log by day and batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        _overwrite_partitions(shape(batch).withColumn("batch", F.lit(int(batch_id))), table, ["day", "batch"])

    return _start(stream, checkpoint, write, available_now)


def stream_bet_state(feed: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the newest version of each bet in a micro-batch to ``table``,
    from which :func:`read_bet_state` takes each bet's current row."""
    return _append_log(feed, table, checkpoint, available_now,
                       lambda batch: I.current_bets(batch).withColumn("day", utc_date("created_at")))


def read_bet_state(spark: SparkSession, table: str) -> DataFrame:
    """One row per bet, its newest version."""
    return I.current_bets(spark.read.parquet(table))


def stream_player_buckets(slots: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                          keep: timedelta = KEEP) -> StreamingQuery:
    """Append signed changes of the settled real-money player buckets.

    A newer version takes back what the bet added before. Casinos and
    currencies stay in the key, so that :func:`read_player_buckets` judges
    them as they are when it reads."""
    changes = signed_changes(slots.withColumn("game_type", F.lit(SLOT)), R.bucket_contribution(),
                             is_settled_real_money(), keep)
    return _append_log(changes, table, checkpoint, available_now,
                       lambda batch: R.sum_changes(batch, R.BUCKET_KEY + ["currency"], "actions")
                       .withColumn("day", utc_date("bucket")))


def read_player_buckets(spark: SparkSession, table: str, casinos: DataFrame, currencies: DataFrame) -> DataFrame:
    """The player buckets that the changes in ``table`` add up to."""
    changes = exclude_play(spark.read.parquet(table), casinos, currencies)
    return R.merge_changes(changes, R.BUCKET_KEY, "actions")


def stream_daily_rollup(feed: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                        keep: timedelta = KEEP) -> StreamingQuery:
    """Append signed changes of the daily bet and money rollup of both feeds,
    by casino, so that :func:`read_daily_rollup` can tell test casinos."""
    changes = signed_changes(feed, R.daily_contribution(), is_placed(), keep)
    return _append_log(changes, table, checkpoint, available_now,
                       lambda batch: R.sum_changes(batch, ["day", "game_type", "game_id", "casino_id", "is_promo"], "bets"))


def read_daily_rollup(spark: SparkSession, table: str, casinos: DataFrame) -> DataFrame:
    """The daily rollup that the changes in ``table`` add up to."""
    return R.merge_changes(R.with_test_flag(spark.read.parquet(table), casinos), R.DAILY_KEY, "bets")
