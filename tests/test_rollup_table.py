"""The stored sketch rollup under merges, expiry, replayed batches and restarts.

All bets of the first tests are made up.
"""

from __future__ import annotations

import glob
import random
from datetime import date, timedelta

import pytest
from builders import bet, bets_df, ts
from pyspark.sql import functions as F

from betwatch.operators.feed import bet_feed
from betwatch.operators.rollups import minute_rollup
from betwatch.plans import streams, volume
from betwatch.sources.tables import BET_SCHEMA, Tables
from betwatch.streaming import jobs
from betwatch.streaming.rollup_table import RollupTable
from betwatch.streaming.sources import table_stream, tagged_feeds

AS_OF = ts("2025-06-09 12:01:00")


def counts(rows):
    return {(r.minute, r.game_type, r.game_id, r.casino_id): r.bets for r in rows.collect()}


def batches(spark, n: int):
    """Slot bets over ten days, many of them in several batches and versions."""
    chance = random.Random(6)
    placed = [(f"b{i}", AS_OF - timedelta(minutes=chance.choice([3, 4, 60, 1500, 11_519, 11_520, 13_000]))) for i in range(60)]
    for _ in range(n):
        rows = [bet(i, at, f"game_{hash(at) % 2}", chance.choice(["wl_1", "wl_1", None]), version=chance.randint(1, 3))
                for i, at in chance.choices(placed, k=25)]
        yield bets_df(spark, rows)


def test_merges_replays_and_expiry(spark, tmp_path):
    table = RollupTable(spark, str(tmp_path / "table"), merge_every=3)
    seen = None
    for number, rows in enumerate(batches(spark, 8)):
        feed = bet_feed(rows, rows.limit(0))
        seen = feed if seen is None else seen.union(feed)
        table.append(feed, number, AS_OF)
        if number in (2, 4, 6):  # the batch is processed again, in number 2 with its merge
            table.append(feed, number, AS_OF)
            table = RollupTable(spark, str(tmp_path / "table"), merge_every=3)
        expected = counts(minute_rollup(seen).where(F.col("minute") > F.lit(AS_OF - timedelta(days=8))))
        assert counts(table.read()) == expected
    table.merge(AS_OF)
    table.merge(AS_OF)
    assert counts(table.read()) == expected
    assert counts(table._partials(table._manifest()[1])) == {}

    later = AS_OF + timedelta(days=7)
    table.merge(later)
    assert counts(table.read()) == {k: n for k, n in expected.items() if k[0].replace(tzinfo=AS_OF.tzinfo) > later - timedelta(days=8)}
    gone = glob.glob(f"{tmp_path}/table/days/day={date(2025, 6, 1)}/slot=*")
    assert gone and all(spark.read.schema("minute timestamp").parquet(path).isEmpty() for path in gone)


def test_stream_of_several_batches_resumes(spark, tmp_path):
    rows = list(batches(spark, 6))
    expected = counts(minute_rollup(bet_feed(rows[0].unionAll(rows[1]).unionAll(rows[2]).unionAll(rows[3]), rows[4].unionAll(rows[5])))
                      .where(F.col("minute") > F.lit(AS_OF - timedelta(days=8))))
    table = RollupTable(spark, str(tmp_path / "table"), merge_every=2)
    for turn in (rows[:1] + rows[4:5], rows[1:4] + rows[5:]):
        for part in turn:
            part.coalesce(1).write.mode("append").parquet(str(tmp_path / ("live" if part in rows[4:] else "slots")))
        slots, live = (table_stream(spark, str(tmp_path / name), BET_SCHEMA, max_files_per_trigger=1) for name in ("slots", "live"))
        jobs.stream_rollup_upkeep(tagged_feeds(slots, live), table, str(tmp_path / "checkpoint"), AS_OF).awaitTermination()
    assert counts(table.read()) == expected


@pytest.fixture(scope="module")
def upkept(spark, sf0001):
    return streams.stream_rollup_upkeep(spark, sf0001)


def test_upkept_rollup_of_the_feeds(spark, sf0001, upkept):
    t = Tables(spark, sf0001)
    exact = minute_rollup(bet_feed(t.slot_actions, t.live_bets)).where("minute > timestamp '2025-06-01 12:01:00+00:00'")
    assert counts(upkept) == counts(exact)
    assert counts(streams.stream_rollup_upkeep(spark, sf0001)) == counts(exact)


def test_volume_alert_reads_the_table(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001, slot_actions="peak_slot_actions", live_bets="peak_live_bets")
    table = RollupTable(spark, str(tmp_path / "table"))
    table.append(bet_feed(t.slot_actions, t.live_bets), 0, AS_OF)
    table.merge(AS_OF)
    found = volume.volume_drop_sketch(spark, sf0001, AS_OF, rollup=table.read())
    windows = volume.volume_windows(AS_OF)
    exact = volume.volume_counts_rollup(minute_rollup(bet_feed(t.slot_actions, t.live_bets)), t.casinos, windows)
    assert found.collect() == volume.volume_alert(exact, t.game_names).collect() != []
