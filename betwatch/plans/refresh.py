"""Nightly loads: each day's arrivals into the stored tables that the alerts read.

A load takes the rows that arrived on one UTC date. It appends them to three
stored tables, none of which is rewritten:

* ``minutes``: the partial minute rollup of the arrivals, whose id sets merge;
* ``buckets`` and ``days``: signed changes of the player buckets and the daily
  rollup. A bet counts by its newest version, so a newer one takes back what
  the bet had added before;
* ``versions``: the newest version of each bet among the arrivals, by which the
  next loads know what a bet has added so far.

What a load writes depends on its own arrivals and on those of earlier dates
only, and lies in partitions of its own, so that a repeated load changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from betwatch.config import SLOT
from betwatch.functions.expr import utc_date
from betwatch.operators import rollups as R
from betwatch.operators.feed import bet_feed, exclude_play, is_placed, is_settled_real_money, latest_versions
from betwatch.sources.storage import job_dir
from betwatch.sources.tables import BET_COLUMNS, BET_SCHEMA, Tables

BET = ["game_type", "bet_id"]
PAYLOAD = ["created_at", "game_id", "casino_id", "player_id", "currency", "bet_size", "bet_eur", "win_eur", "status",
           "free_spins"]
MONEY = "decimal(28,4)"
SCHEMAS = {
    "minutes": "minute timestamp, game_type string, game_id string, casino_id string, bet_ids array<string>, bets long, "
               "first_at timestamp",
    "versions": "game_type string, bet_id string, version long, "
                + ", ".join(f"{c} {BET_SCHEMA[c].dataType.simpleString()}" for c in PAYLOAD),
    "buckets": "bucket timestamp, game_id string, casino_id string, player_id string, currency string, actions long, "
               f"bet_eur {MONEY}, win_eur {MONEY}",
    "days": f"game_type string, game_id string, casino_id string, is_promo boolean, bets long, bet_eur {MONEY}, "
            f"win_eur {MONEY}",
}


class StoredTables:
    """The tables below ``home`` that nightly loads keep current."""

    def __init__(self, spark: SparkSession, home: str):
        self.spark, self.home = spark, home

    def _write(self, rows: DataFrame, name: str) -> None:
        (
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("load_day", "day").parquet(f"{self.home}/{name}")
        )

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.schema(f"{SCHEMAS[name]}, load_day date, day date").parquet(f"{self.home}/{name}")

    def load(self, feed: DataFrame, dates: Sequence[date] | None = None) -> None:
        """Load the rows of both feeds that arrived on ``dates``, by default on
        all dates. Several dates give the same tables together as one by one,
        the earliest first."""
        arrivals = feed.withColumn("load_day", utc_date("synced_at"))
        if dates is not None:
            arrivals = arrivals.where(F.col("load_day").isin(list(dates)))
        self._write(R.minute_rollup(arrivals, ["load_day"]), "minutes")
        newest = latest_versions(arrivals.select("load_day", *BET, "version", *PAYLOAD), ["load_day", *BET])
        self._write(newest.withColumn("day", utc_date("created_at")), "versions")

        # Versions of a bet share their creation time, so only the days that got arrivals can hold earlier ones.
        loaded = self._read("versions")
        days = arrivals.select(utc_date("created_at").alias("day"), "load_day").distinct().collect()
        loaded = loaded.where(F.col("day").isin(sorted({r["day"] for r in days})))
        changed = self._revisions(loaded).where(F.col("load_day").isin(sorted({r["load_day"] for r in days}))).persist()
        slots = changed.where(is_settled_real_money()).where(F.col("game_type") == SLOT)
        buckets = slots.select("load_day", "sign", *[c.alias(n) for n, c in R.bucket_contribution().items()])
        buckets = R.sum_changes(buckets, ["load_day", *R.BUCKET_KEY, "currency"], "actions")
        self._write(buckets.withColumn("day", utc_date("bucket")), "buckets")
        daily = changed.where(is_placed()).select("load_day", "sign", *[c.alias(n) for n, c in R.daily_contribution().items()])
        self._write(R.sum_changes(daily, ["load_day", "day", "game_type", "game_id", "casino_id", "is_promo"], "bets"), "days")
        changed.unpersist()

    @staticmethod
    def _revisions(loaded: DataFrame) -> DataFrame:
        """Each bet's newest version as of each load that brought a newer one,
        with ``sign`` 1, and the version that it replaces with ``sign`` -1."""
        loads = Window.partitionBy(*BET).orderBy("load_day")
        rows = loaded.select("load_day", *BET, F.struct("version", *PAYLOAD).alias("row"))
        rows = rows.withColumn("before", F.max("row").over(loads.rowsBetween(Window.unboundedPreceding, -1)))
        newer = rows.where("before IS NULL OR row.version > before.version")
        signed = F.array(F.struct(F.lit(-1).alias("sign"), F.col("before").alias("row")),
                         F.struct(F.lit(1).alias("sign"), F.col("row").alias("row")))
        return newer.select("load_day", *BET, F.inline(signed)).where("row IS NOT NULL").select("load_day", *BET, "sign", "row.*")

    def minute_rollup(self) -> DataFrame:
        """The minute rollup of all rows loaded so far, one row per key."""
        return R.merge_partial_rollup(self._read("minutes"))

    def player_buckets(self, casinos: DataFrame, currencies: DataFrame) -> DataFrame:
        """The player buckets of all rows loaded so far."""
        return R.merge_changes(exclude_play(self._read("buckets"), casinos, currencies), R.BUCKET_KEY, "actions")

    def daily_rollup(self, casinos: DataFrame) -> DataFrame:
        """The daily rollup of all rows loaded so far."""
        return R.merge_changes(R.with_test_flag(self._read("days"), casinos), R.DAILY_KEY, "bets")

    def restatements(self) -> DataFrame:
        """Totals per day and feed after each load that changed them, and by how much."""
        sums = ["bets", "bet_eur", "win_eur"]
        key = ["load_day", "day", "game_type"]
        changes = self._read("days").groupBy(*key).agg(*[F.sum(c).alias(c) for c in sums])
        so_far = Window.partitionBy("day", "game_type").orderBy("load_day")
        types = {"bets": "long", "bet_eur": MONEY, "win_eur": MONEY}
        return changes.where("bets != 0 OR bet_eur != 0 OR win_eur != 0").select(
            *key, *[F.sum(c).over(so_far).cast(types[c]).alias(c) for c in sums],
            *[F.col(c).cast(types[c]).alias(f"{c}_change") for c in sums])


def nightly_refresh(spark: SparkSession, data_dir: str, dates: Sequence[date] | None = None) -> DataFrame:
    """Load the arrivals of ``dates`` (by default of every date) into the stored
    minute rollup, player buckets and daily rollup, and report how each load so
    far changed the totals of each day: late bets, new statuses, cancellations.

    The tables belong to the feeds of ``data_dir``; :func:`stored_tables` reads them.
    """
    t = Tables(spark, data_dir)
    tables = stored_tables(spark, data_dir)
    tables.load(bet_feed(t.slot_actions, t.live_bets, BET_COLUMNS), dates)
    return tables.restatements()


def stored_tables(spark: SparkSession, data_dir: str) -> StoredTables:
    """The tables that the nightly loads of ``data_dir`` keep."""
    return StoredTables(spark, job_dir(spark, "nightly_refresh", data_dir))
