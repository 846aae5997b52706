"""Streams over several micro-batches, with a restart and a replayed batch,
end equal to the batch jobs."""

from __future__ import annotations

import tempfile
from datetime import timedelta

from pyspark.sql import functions as F

from betwatch.operators.feed import bet_feed
from betwatch.operators.quality import missing_rates, quality_flags
from betwatch.operators.rollups import daily_rollup, minute_rollup, player_bucket_rollup
from betwatch.sources.tables import BET_SCHEMA
from betwatch.streaming import jobs as J
from betwatch.streaming.sources import table_stream, tagged_feeds
from builders import bet, bets_df, casinos_df, currencies_df, empty_bets, games_df, ts

T0 = ts("2024-01-29T10:00:00")


def _files(spark, folder: str, batches: list[list[tuple]]) -> None:
    for i, rows in enumerate(batches):
        bets_df(spark, rows).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")


def _batches():
    b1 = [bet(f"a{i}", T0 + timedelta(seconds=20 * i), "g1", version=1, status="PENDING", win_eur=0)
          for i in range(6)]
    b2 = [bet("a0", T0, "g1", version=2, status="COMPLETED", win_eur=3),  # newer version of a0
          bet("a1", T0 + timedelta(seconds=20), "g1", version=1, status="PENDING"),  # repeated row
          bet("late", T0 - timedelta(days=1), "g2", version=1)]  # a day late
    b3 = [bet("a2", T0 + timedelta(seconds=40), "g1", version=3, status="CANCELLED"),
          bet("a3", T0 + timedelta(seconds=60), "g1", version=0, status="PENDING"),  # older version, late
          bet("z", T0 + timedelta(minutes=9), "g1", bet_size=0)]
    return [b1, b2, b3]


def _stream(spark, folder):
    slots = table_stream(spark, folder + "/*", BET_SCHEMA, max_files_per_trigger=1)
    return slots


def _all_rows(spark):
    rows = [r for b in _batches() for r in b]
    return bets_df(spark, rows)


def _sorted(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_minute_rollup_stream_restart_and_replay(spark):
    home = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = f"{home}/src"
    batches = _batches()
    _files(spark, src, batches[:2])
    feed = tagged_feeds(_stream(spark, src), _stream(spark, src).where(F.lit(False)))
    J.stream_minute_rollup(feed, f"{home}/table", f"{home}/ck").awaitTermination()
    # Restart on the same checkpoint after more files arrived.
    bets_df(spark, batches[2]).coalesce(1).write.parquet(f"{src}/part2")
    feed = tagged_feeds(_stream(spark, src), _stream(spark, src).where(F.lit(False)))
    J.stream_minute_rollup(feed, f"{home}/table", f"{home}/ck").awaitTermination()
    got = J.read_stream_rollup(spark, f"{home}/table")
    want = minute_rollup(bet_feed(_all_rows(spark), empty_bets(spark)))
    cols = ["minute", "game_type", "game_id", "casino_id", "bets"]
    assert _sorted(got, cols) == _sorted(want, cols)
    assert spark.read.parquet(f"{home}/table").select("batch").distinct().count() >= 3


def test_replaying_a_batch_changes_no_count(spark):
    home = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    batch = bet_feed(bets_df(spark, _batches()[0]), empty_bets(spark))
    for _ in range(2):
        partial = minute_rollup(batch).withColumn("batch", F.lit(7))
        partial.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "day", "batch").parquet(f"{home}/table")
    got = J.read_stream_rollup(spark, f"{home}/table")
    assert sum(r.bets for r in got.collect()) == 6


def test_version_aware_streams_equal_batch(spark):
    home = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = f"{home}/src"
    _files(spark, src, _batches())
    casinos, currencies = casinos_df(spark), currencies_df(spark)
    J.stream_player_buckets(_stream(spark, src), f"{home}/buckets", f"{home}/ck1").awaitTermination()
    want = player_bucket_rollup(_all_rows(spark), casinos, currencies)
    cols = ["bucket", "game_id", "casino_id", "player_id", "bet_eur", "win_eur", "actions"]
    assert _sorted(J.read_player_buckets(spark, f"{home}/buckets", casinos, currencies), cols) == _sorted(want, cols)

    feed = tagged_feeds(_stream(spark, src), _stream(spark, src).where(F.lit(False)))
    J.stream_daily_rollup(feed, f"{home}/daily", f"{home}/ck2").awaitTermination()
    want = daily_rollup(bet_feed(_all_rows(spark), empty_bets(spark)), casinos)
    cols = ["day", "game_type", "game_id", "is_test", "is_promo", "bets", "bet_eur", "win_eur"]
    assert _sorted(J.read_daily_rollup(spark, f"{home}/daily", casinos), cols) == _sorted(want, cols)

    J.stream_bet_state(feed, f"{home}/state", f"{home}/ck3").awaitTermination()
    state = {r.bet_id: (r.version, r.status) for r in J.read_bet_state(spark, f"{home}/state").collect()}
    assert state["a0"] == (2, "COMPLETED") and state["a2"] == (3, "CANCELLED") and state["a3"][0] == 1


def test_changed_bets_take_back_what_they_added(spark):
    home = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = f"{home}/src"
    batches = [
        [bet("c", T0, "g1", version=1), bet("k", T0, "g2", version=2, bet_size=5), bet("t", T0, "g4", casino="wl_2")],
        [bet("c", T0, "g1", version=2, status="CANCELLED"), bet("k", T0, "g2", version=1, bet_size=9)],
        [bet("k", T0, "g2", version=3, bet_size=7), bet("c", T0, "g1", version=2, status="CANCELLED")],
    ]
    currencies = currencies_df(spark)
    for i, rows in enumerate(batches):  # a restart before each file
        bets_df(spark, rows).coalesce(1).write.parquet(f"{src}/part{i}")
        J.stream_player_buckets(_stream(spark, src), f"{home}/table", f"{home}/ck").awaitTermination()
        got = J.read_player_buckets(spark, f"{home}/table", casinos_df(spark), currencies)
        want = player_bucket_rollup(bets_df(spark, sum(batches[:i + 1], [])), casinos_df(spark), currencies)
        cols = ["bucket", "game_id", "casino_id", "player_id", "bet_eur", "win_eur", "actions"]
        assert _sorted(got, cols) == _sorted(want, cols)
    assert {r.game_id: r.bet_eur for r in got.collect()} == {"g2": 7, "g4": 1}
    # The bets of the last batch alone were written, and nothing for the repeated row.
    last = spark.read.parquet(f"{home}/table").where("game_id != 'g4'").groupBy("batch").count().orderBy("batch").collect()
    assert [r["count"] for r in last] == [2, 1, 1]
    # A casino that turned into a test casino since takes its buckets away.
    tested = casinos_df(spark, [("wl_1", False, 1, False), ("wl_2", True, 2, False)])
    assert {r.game_id for r in J.read_player_buckets(spark, f"{home}/table", tested, currencies).collect()} == {"g2"}


def test_missing_rate_waits_for_the_feed_that_is_read_later(spark):
    home = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    minutes = [ts("2024-01-29T11:00:00") + timedelta(minutes=i) for i in range(12)]
    slots = [bet(f"s{i}", m, "g1", country="de" if i % 2 else "DE") for i, m in enumerate(minutes)]
    live = [bet(f"l{i}", m, "g1", player=None if i % 3 else "p1") for i, m in enumerate(minutes)]
    _files(spark, f"{home}/slots", [slots[:6], slots[6:]])
    schema = BET_SCHEMA
    names = casinos_df(spark), currencies_df(spark), games_df(spark, ["g1"])

    def run():
        feed = tagged_feeds(table_stream(spark, f"{home}/slots/*", schema, max_files_per_trigger=1),
                            table_stream(spark, f"{home}/live/*", schema, max_files_per_trigger=1), tag="feed_type")
        J.stream_missing_rate(feed, *names, home).awaitTermination()

    bets_df(spark, []).coalesce(1).write.parquet(f"{home}/live/none")
    run()  # reads all slot rows before the first live row
    assert {r.feed_type for r in J.read_missing_rate(spark, home).collect()} == {"slot"}
    for i in range(3):
        bets_df(spark, live[4 * i:4 * i + 4]).coalesce(1).write.parquet(f"{home}/live/part{i}")
    run()
    got = [(r.minute, r.feed_type, r.field, r.null_pct) for r in J.read_missing_rate(spark, home, ended=True).collect()]
    rows = bet_feed(bets_df(spark, slots), bets_df(spark, live), tag="feed_type").withColumn(
        "minute", F.date_trunc("minute", "created_at"))
    want = missing_rates(quality_flags(rows, *names), ["minute", "feed_type"]).collect()
    assert len(got) == 2 * 12 * 6
    assert sorted(got) == sorted((r.minute, r.feed_type, r.field, r.null_pct) for r in want)


def test_missing_rate_stream_emits_closed_minutes_once(spark):
    home = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = f"{home}/src"
    m0 = ts("2024-01-29T11:00:00")
    b1 = [bet("x1", m0 + timedelta(seconds=5), "g1", country="de"), bet("x2", m0 + timedelta(seconds=6), "g1")]
    # Arrives more than 2 minutes after its minute closed: ignored.
    b2 = [bet("x3", m0 + timedelta(seconds=7), "g1", synced=m0 + timedelta(minutes=4))]
    b3 = [bet("y1", m0 + timedelta(minutes=5), "g1")]
    _files(spark, src, [b1, b2, b3])
    feed = tagged_feeds(_stream(spark, src), _stream(spark, src).where(F.lit(False)), tag="feed_type")
    J.stream_missing_rate(feed, casinos_df(spark), currencies_df(spark), games_df(spark, ["g1"]),
                          home).awaitTermination()
    out = {(r.minute, r.field): r.null_pct for r in J.read_missing_rate(spark, home).collect()}
    assert out[(m0.replace(tzinfo=None), "country")] == 50.0
    assert all(k[0] == m0.replace(tzinfo=None) for k in out)
