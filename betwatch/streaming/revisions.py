"""Signed changes of totals over bets that are sent again in newer versions.

What a bet adds to a total follows from its newest version. A streaming
aggregate keeps the versions of each bet with the micro-batch that read them.
When a newer version changes what the bet adds, the old contribution is
emitted with sign -1 and the new one with sign +1. Totals are the sums of
these rows: a micro-batch writes rows for its own bets only, and a bet that is
cancelled or repeated leaves nothing behind.

The versions lie in Spark's state store, a few short rows a bet, until no more
can come: ``keep`` after the newest creation time seen.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEEP = timedelta(days=8)


def signed_changes(feed: DataFrame, contribution: dict[str, Column], where: Column,
                   keep: timedelta = KEEP) -> DataFrame:
    """Stream of the columns in ``contribution`` and their ``sign``, to be
    written in update mode.

    ``contribution`` names what a bet's newest version adds if it satisfies
    ``where``. ``feed`` is a stream with ``game_type``; all versions of a bet
    have one creation time. Versions of bets created more than ``keep`` before
    the newest creation time are ignored.
    """
    adds = F.when(where, F.struct(*[c.alias(name) for name, c in contribution.items()]))
    # Spark gives a micro-batch one current time and repeats it if the batch runs again.
    rows = feed.withWatermark("created_at", f"{int(keep.total_seconds())} seconds").select(
        "game_type", "bet_id", "created_at", "version", adds.alias("adds"), F.current_timestamp().alias("read_at")
    )
    versions = rows.groupBy("game_type", "bet_id", "created_at").agg(
        F.collect_set(F.struct("version", "adds", "read_at")).alias("seen")
    ).withColumn("batch_time", F.current_timestamp())
    before = F.array_max(F.filter("seen", lambda v: v["read_at"] != F.col("batch_time")))["adds"]
    changed = versions.select(before.alias("before"), F.array_max("seen")["adds"].alias("now"))
    changed = changed.where(~F.col("before").eqNullSafe(F.col("now")))
    signed = F.array(F.struct(F.col("before").alias("adds"), F.lit(-1).alias("sign")),
                     F.struct(F.col("now").alias("adds"), F.lit(1).alias("sign")))
    return changed.select(F.inline(signed)).where("adds IS NOT NULL").select("adds.*", "sign")
