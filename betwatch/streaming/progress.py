"""How far each feed of a stream has been read, by arrival time.

A stream over several feeds may read one of them later than another, so each
feed has its own newest arrival. It is stored for every micro-batch, and a
batch starts from what the batch before it stored: one that runs again after
a failure sees the same progress.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "feed string, read_to long"


class FeedProgress:
    """Newest ``synced_at`` in microseconds by the value of column ``tag``,
    in a stream whose feeds come in order of arrival."""

    def __init__(self, path: str, tag: str = "game_type"):
        self.path, self.tag = path, tag

    def advance(self, batch: DataFrame, batch_id: int) -> tuple[dict[str, int], dict[str, int]]:
        """Progress before and after micro-batch ``batch_id``, stored for the next."""
        spark = batch.sparkSession
        before = dict(spark.read.schema(SCHEMA).parquet(f"{self.path}/batch={batch_id - 1}").collect()) if batch_id else {}
        newest = batch.groupBy(self.tag).agg(F.max(F.unix_micros("synced_at"))).collect()
        now = before | {feed: max(at, before.get(feed, at)) for feed, at in newest if at is not None}
        spark.createDataFrame(list(now.items()), SCHEMA).coalesce(1).write.mode("overwrite").option(
            "partitionOverwriteMode", "static").parquet(f"{self.path}/batch={batch_id}")
        return before, now

    def latest(self, spark: SparkSession) -> dict[str, int]:
        """Progress after the last micro-batch."""
        rows = spark.read.schema(f"{SCHEMA}, batch long").parquet(self.path)
        return dict(rows.groupBy("feed").agg(F.max("read_to")).collect())


def read_by_all(read_to: dict[str, int], feeds: Sequence[str], patience: timedelta | None = None) -> int | None:
    """Arrival time up to which every one of ``feeds`` has been read, None if
    one has brought nothing yet. With ``patience``, a feed further than that
    behind the newest arrival counts as silent and holds nothing back."""
    if not read_to:
        return None
    times = [read_to.get(feed) for feed in feeds]
    if patience is not None:
        silent = max(read_to.values()) - int(patience.total_seconds() * 1_000_000)
        times = [silent if at is None else max(at, silent) for at in times]
    return None if None in times else min(times)
