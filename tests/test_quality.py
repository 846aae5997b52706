"""Missing-dimension checks: what counts as missing, rates and their floor."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from betwatch.config import FIELD_CASINO, FIELD_COUNTRY, FIELD_CURRENCY, FIELD_EUR, FIELD_GAME, FIELD_PLAYER
from betwatch.operators.feed import bet_feed, exclude_test_casinos
from betwatch.operators.quality import missing_pct, missing_rates, quality_flags, unknown_keys
from builders import bet, bets_df, casinos_df, currencies_df, empty_bets, games_df, ts

T0 = ts("2024-01-29T11:59:10")
CASINOS = [("wl_1", False, 1, False), ("wl_gone", True, 1, False), ("wl_gone", True, 2, True),
           ("wl_test", True, 1, False)]


def _flags(spark, rows):
    feed = bet_feed(bets_df(spark, rows), empty_bets(spark), tag="feed_type")
    return quality_flags(feed, casinos_df(spark, CASINOS), currencies_df(spark), games_df(spark, ["g1"]))


@pytest.mark.parametrize("country,bad", [
    ("", True), (None, True), ("de", True), ("DEU", True), ("DE\n", True), (" AT", True),
    ("DE", False), ("ZZ", False),
])
def test_country_shape(spark, country, bad):
    r = _flags(spark, [bet("b", T0, "g1", country=country)]).first()
    assert r.bad_country is bad


def test_keys_compare_exactly(spark):
    rows = [
        bet("a", T0, "g1", casino=" wl_1"),
        bet("b", T0, "G1"),
        bet("c", T0, "g1", currency="eur"),
        bet("d", T0, "g1", casino=None, player=None, currency=""),
        bet("e", T0, "g1", casino="wl_gone"),
        bet("f", T0, "g1", bet_size=0, bet_eur=0),
        bet("g", T0, "g1", bet_size=5, bet_eur=0),
        bet("h", T0, "g1", bet_size=5, bet_eur=None),
        bet("i", T0, "g1", currency="FUN"),
    ]
    got = {r.bet_id: (r.bad_casino, r.bad_game, r.bad_currency, r.bad_player, r.bad_eur)
           for r in _flags(spark, rows).collect()}
    assert got["a"] == (True, False, False, False, False)
    assert got["b"] == (False, True, False, False, False)
    assert got["c"] == (False, False, True, False, False)
    assert got["d"] == (True, False, True, True, False)
    # A deleted casino is missing even though it used to be a test casino.
    assert got["e"][0] is True
    assert got["f"][4] is False and got["g"][4] is True and got["h"][4] is True
    # Play money is a valid currency.
    assert got["i"][2] is False


def test_rate_floor_and_rounding(spark):
    df = spark.createDataFrame([(1, 13500), (1, 3000000), (0, 10), (3, 7)], "h long, n long")
    got = [r[0] for r in df.select(missing_pct(F.col("h"), F.col("n"))).collect()]
    assert got == [0.0074, 0.0001, 0.0, 42.8571]


def test_clean_feed_reports_zero_and_idle_feed_nothing(spark):
    rows = [bet(f"s{i}", T0 + timedelta(seconds=i), "g1") for i in range(5)]
    rows += [bet("t1", T0, "g1", casino="wl_test", country="xx")]
    feed = bet_feed(bets_df(spark, rows), empty_bets(spark), tag="feed_type")
    feed = exclude_test_casinos(feed, casinos_df(spark, CASINOS))
    flagged = quality_flags(feed, casinos_df(spark, CASINOS), currencies_df(spark), games_df(spark, ["g1"]))
    out = {(r.feed_type, r.field): r.null_pct for r in missing_rates(flagged, ["feed_type"]).collect()}
    assert set(out) == {("slot", f) for f in (FIELD_CASINO, FIELD_COUNTRY, FIELD_GAME, FIELD_CURRENCY,
                                              FIELD_PLAYER, FIELD_EUR)}
    assert set(out.values()) == {0.0}


def test_unknown_key_report_tells_deleted_from_never_seen(spark):
    rows = [bet("a", T0, "g1", casino="wl_gone"), bet("b", T0, "g1", casino="wl_9001"), bet("c", T0, "g1", casino=None)]
    feed = bet_feed(bets_df(spark, rows), empty_bets(spark), tag="feed_type")
    out = {(r.dimension, r.value): r.known for r in
           unknown_keys(feed, casinos_df(spark, CASINOS), currencies_df(spark), games_df(spark, ["g1"])).collect()}
    assert out == {("casino", "wl_gone"): "deleted", ("casino", "wl_9001"): "never", ("casino", ""): "never"}
