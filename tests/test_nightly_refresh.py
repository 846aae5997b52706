"""Nightly loads keep the stored tables equal to the batch rollups."""

from __future__ import annotations

import tempfile
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from betwatch.operators import rollups as R
from betwatch.operators.feed import bet_feed
from betwatch.plans.refresh import StoredTables
from builders import bet, bets_df, casinos_df, currencies_df, empty_bets, ts


def _rows(df, columns=None):
    return sorted(tuple(map(str, r)) for r in (df.select(*columns) if columns else df).collect())


def _home():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _assert_current(tables, feed, casinos, currencies):
    """The stored tables equal the rollups of ``feed``."""
    minutes = ["minute", "game_type", "game_id", "casino_id", "bets", "day"]
    assert _rows(tables.minute_rollup(), minutes) == _rows(R.minute_rollup(feed), minutes)
    buckets = [*R.BUCKET_KEY, "bet_eur", "win_eur", "actions"]
    slots = feed.where("game_type = 'slot'").drop("game_type")
    assert _rows(tables.player_buckets(casinos, currencies), buckets) == _rows(
        R.player_bucket_rollup(slots, casinos, currencies), buckets)
    days = [*R.DAILY_KEY, "bets", "bet_eur", "win_eur"]
    assert _rows(tables.daily_rollup(casinos), days) == _rows(R.daily_rollup(feed, casinos), days)


def _made_up_feed(spark):
    """Bets of 1 and 2 March: settled a day later, lost by a cancellation, sent twice, out of order and late."""
    first, second = "2024-03-01T23:50:00", "2024-03-02T10:00:00"
    d1, d2, d3 = (ts(f"2024-03-0{d}T23:59:00") for d in (1, 2, 3))
    slots = [
        bet("settled", first, "a", status="PENDING", synced=d1, bet_size=5),
        bet("settled", first, "a", version=2, synced=d2, bet_size=5, win_eur=3),
        bet("lost", first, "a", synced=d1, bet_size=7),
        bet("lost", first, "a", version=3, status="PENDING", synced=d3, bet_size=7),
        bet("twice", second, "a", synced=d2), bet("twice", second, "a", synced=d3),
        bet("disordered", second, "b", version=2, synced=d2, bet_size=2),
        bet("disordered", second, "b", version=1, status="PENDING", synced=d3, bet_size=2),
        bet("late", first, "b", casino=None, player=None, synced=d3, bet_size=11),
        bet("free", second, "a", synced=d2, bet_size=0),
    ]
    live = [bet("settled", first, "table", synced=d1, bet_size=1), bet("play", second, "table", casino="wl_test", synced=d2)]
    return bet_feed(bets_df(spark, slots), bets_df(spark, live))


def test_loads_one_by_one_keep_the_tables_current(spark):
    feed, casinos, currencies = _made_up_feed(spark), casinos_df(spark), currencies_df(spark)
    tables, dates = StoredTables(spark, _home()), [date(2024, 3, d) for d in (1, 2, 3)]
    for k, day in enumerate(dates):
        tables.load(feed, [day])
        _assert_current(tables, feed.where(F.to_date("synced_at") <= F.lit(day)), casinos, currencies)
    report = _rows(tables.restatements())
    at_once = StoredTables(spark, _home())
    at_once.load(feed)
    assert _rows(at_once.restatements()) == report
    for day in dates:
        tables.load(feed, [day])
        assert _rows(tables.restatements()) == report
    _assert_current(tables, feed, casinos, currencies)


def test_report_shows_late_bets_and_status_changes(spark):
    tables = StoredTables(spark, _home())
    tables.load(_made_up_feed(spark))
    slots = {(r.load_day.day, r.day.day): tuple(map(Decimal, r[3:])) for r in tables.restatements().collect()
             if r.game_type == "slot"}
    assert slots == {
        (1, 1): (2, 7, 0, 2, 7, 0),
        (2, 1): (2, 12, 3, 0, 5, 3),
        (2, 2): (2, 3, 0, 2, 3, 0),
        (3, 1): (3, 16, 3, 1, 4, 0),
    }


def test_no_rows(spark):
    tables = StoredTables(spark, _home())
    tables.load(bet_feed(empty_bets(spark), empty_bets(spark)))
    assert tables.restatements().isEmpty() and tables.minute_rollup().isEmpty()
    tables.load(_made_up_feed(spark))
    before = _rows(tables.restatements())
    tables.load(bet_feed(empty_bets(spark), empty_bets(spark)))
    assert _rows(tables.restatements()) == before
