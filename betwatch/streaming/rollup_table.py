"""The stored minute rollup of approximate bet counts, fed by a stream.

Micro-batches append partial rows, and every few batches they are merged into
one row per key while expired days are dropped. Readers and a restarted stream
go by a manifest, which names the current version of each day and the last
batch merged into it:

* ``partials/<0|1>/batch=N`` holds the batches since the last merge. Groups of
  batches take turns, and a new group replaces the group before the last;
* ``days/day=D/slot=<0|1>`` holds merged rows. A merge writes only the days
  that got rows, each next to its current version;
* ``manifest/<0|1>`` holds the last two manifests. One becomes current as soon
  as it is complete, after everything that it names.

A failure at any point leaves the current version whole, and a batch or merge
that runs again replaces what it wrote. Counts are distinct-count sketches, so
that a row that arrives twice is counted once.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from betwatch.functions.expr import as_utc, ts_lit
from betwatch.operators.rollups import merge_partial_sketches, minute_rollup_sketch

ROWS = ("minute timestamp, game_type string, game_id string, casino_id string, bet_sketch binary, bets long, "
        "first_at timestamp, day date")
MANIFEST = "version long, merged_batch long, slots map<date, int>"
COLUMNS = ["minute", "game_type", "game_id", "casino_id", "bet_sketch", "bets", "first_at", "day"]


class RollupTable:
    """The rollup stored in folder ``home``, holding rows of the last ``ttl``."""

    def __init__(self, spark: SparkSession, home: str, ttl: timedelta = timedelta(days=8), merge_every: int = 12):
        self.spark, self.home, self.ttl, self.merge_every = spark, home, ttl, merge_every
        for slot in (0, 1):
            manifest = spark.createDataFrame([(slot - 1, -1, {})], MANIFEST)
            manifest.write.mode("ignore").parquet(f"{home}/manifest/{slot}")
            self._none(f"{ROWS}, batch long").write.mode("ignore").parquet(f"{home}/partials/{slot}")

    def _none(self, schema: str) -> DataFrame:
        return self.spark.createDataFrame([], schema)

    def _manifest(self) -> tuple[int, int, dict[date, int]]:
        rows = self.spark.read.schema(MANIFEST).parquet(f"{self.home}/manifest/*").collect()
        return tuple(max(rows, key=lambda r: r["version"]))

    def _days(self, slots: dict[date, int]) -> DataFrame:
        """Merged rows of the days in ``slots``."""
        paths = [f"{self.home}/days/day={day}/slot={slot}" for day, slot in slots.items()]
        if not paths:
            return self._none(ROWS)
        reader = self.spark.read.schema(f"{ROWS}, slot int").option("basePath", f"{self.home}/days")
        return reader.parquet(*paths).select(*COLUMNS)

    def _partials(self, after: int) -> DataFrame:
        """Rows of the batches that come after the one last merged."""
        reader = self.spark.read.schema(f"{ROWS}, batch long")
        both = [reader.parquet(f"{self.home}/partials/{slot}") for slot in (0, 1)]
        return both[0].unionByName(both[1]).where(F.col("batch") > after)

    def _alive(self, rows: DataFrame, as_of: datetime) -> DataFrame:
        return rows.where(F.col("minute") > ts_lit(as_of - self.ttl))

    def append(self, feed: DataFrame, batch_id: int, as_of: datetime | str) -> None:
        """Store the rollup of a micro-batch; with the last one of a group, merge all."""
        group, number = divmod(int(batch_id), self.merge_every)
        rows = self._alive(minute_rollup_sketch(feed), as_utc(as_of)).withColumn("batch", F.lit(int(batch_id)).cast("long"))
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic" if number else "static")
            .partitionBy("batch").parquet(f"{self.home}/partials/{group % 2}")
        )
        if number == self.merge_every - 1:
            self.merge(as_of)

    def merge(self, as_of: datetime | str) -> None:
        """Merge all partial rows into their days and drop what has expired."""
        version, merged_batch, slots = self._manifest()
        cutoff = as_utc(as_of) - self.ttl
        partials = self._partials(merged_batch)
        found = partials.select("day", "batch").distinct().collect()
        alive = {day: slot for day, slot in slots.items() if day >= cutoff.date()}
        # The day in which the cutoff lies holds expired minutes even if nothing arrived for it.
        touched = {r["day"] for r in found if r["day"] >= cutoff.date()} | ({cutoff.date()} & set(alive))
        rows = self._days({day: alive[day] for day in touched & set(alive)}).unionByName(partials.drop("batch"))
        rows = self._alive(rows, as_utc(as_of))
        if cutoff.date() in touched and rows.where(F.col("day") == F.lit(cutoff.date())).isEmpty():
            touched.remove(cutoff.date())
            alive.pop(cutoff.date(), None)
        if touched:
            written = {day: 1 - alive.get(day, 1) for day in touched}
            slot = F.create_map(*[F.lit(x) for item in written.items() for x in item])[F.col("day")]
            (
                merge_partial_sketches(rows).withColumn("slot", slot)
                .repartitionByRange("minute").sortWithinPartitions("minute", "game_type", "game_id", "casino_id")
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("day", "slot").parquet(f"{self.home}/days")
            )
            alive |= written
        newest = max([merged_batch, *(r["batch"] for r in found)])
        manifest = self.spark.createDataFrame([(version + 1, newest, alive)], MANIFEST)
        manifest.write.mode("overwrite").parquet(f"{self.home}/manifest/{(version + 1) % 2}")
        for day in set(slots) - set(alive):
            for slot in (0, 1):
                self._none("minute timestamp").write.mode("overwrite").parquet(f"{self.home}/days/day={day}/slot={slot}")

    def read(self, as_of: datetime | str | None = None) -> DataFrame:
        """One row per minute, feed, game and casino, with batches that are not merged yet."""
        _, merged_batch, slots = self._manifest()
        rows = self._days(slots).unionByName(self._partials(merged_batch).drop("batch"))
        return merge_partial_sketches(rows if as_of is None else self._alive(rows, as_utc(as_of)))
