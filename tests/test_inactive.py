"""Inactive-game rule: lifecycle stages, busy history and silence."""

from __future__ import annotations

from datetime import timedelta

from betwatch.config import InactivityRule
from betwatch.operators.feed import bet_feed, placed_bets
from betwatch.operators.inactivity import (
    game_activity,
    game_history,
    game_lifecycle,
    inactive_games,
    inactivity_windows,
    monitored_rows,
    recent_traffic,
    window_bets,
)
from betwatch.sources.dimensions import current_games
from builders import bet, bets_df, casinos_df, empty_bets, games_df, ts

AS_OF = ts("2024-01-29T12:02:00")
W = inactivity_windows(AS_OF)


def _history(game: str, per_day: list[int], casino: str = "wl_1") -> list[tuple]:
    """An old first bet, then ``per_day[d-1]`` bets in the window moved back ``d`` days."""
    rows = [bet(f"{game}-first", "2024-01-15T08:00:00", game, casino=casino)]
    for d, n in enumerate(per_day, start=1):
        start = W.window.start - timedelta(days=d)
        rows += [bet(f"{game}-{d}-{i}", start + timedelta(minutes=5 * i), game, casino=casino) for i in range(n)]
    return rows


def _run(spark, rows, catalog, rule=InactivityRule()):
    feed = bet_feed(bets_df(spark, rows), empty_bets(spark))
    casinos = casinos_df(spark)
    recent = monitored_rows(feed, casinos, span=W.history.cover(W.previous_day).cover(W.window))
    history = game_history(placed_bets(feed), casinos, AS_OF)
    act = game_activity(game_lifecycle(history, AS_OF, W, rule), window_bets(recent, W, rule),
                        recent_traffic(recent, W), rule)
    out = inactive_games(act, current_games(games_df(spark, catalog[0], catalog[1])), rule)
    return {r.game_id: (r.lifecycle, r.expected_bets) for r in out.collect()}


def _anchor():
    # The oldest row of the feed, so that seven days are covered.
    return [bet("anchor", "2024-01-20T00:00:00", "anchor_game")]


def test_lifecycle_cases(spark):
    rows = _anchor()
    rows += _history("steady", [10] * 7)
    rows += _history("one_quiet_day", [10, 10, 4, 10, 10, 10, 10])
    rows += _history("played_now", [10] * 7) + [bet("pn", W.window.start + timedelta(minutes=5), "played_now")]
    rows += _history("test_only_now", [10] * 7) + [
        bet("tn", W.window.start + timedelta(minutes=5), "test_only_now", casino="wl_test")]
    # New releases: first bet on 01-22, with 20 or 19 bets in the previous 24 h.
    rows += [bet("nr20-0", "2024-01-22T08:00:00", "new_20")]
    rows += [bet(f"nr20-{i}", W.previous_day.start + timedelta(minutes=30 * i), "new_20") for i in range(1, 21)]
    rows += [bet("nr19-0", "2024-01-22T08:00:00", "new_19")]
    rows += [bet(f"nr19-{i}", W.previous_day.start + timedelta(minutes=30 * i), "new_19") for i in range(1, 20)]
    # First bet on 01-21: judged as established, and it has no busy history.
    rows += [bet("old-0", "2024-01-21T08:00:00", "first_0121")]
    rows += [bet(f"old-{i}", W.previous_day.start + timedelta(minutes=30 * i), "first_0121") for i in range(1, 21)]
    # Retired (nothing yesterday), deleted from the catalog, excluded.
    rows += _history("retired", [0, 10, 10, 10, 10, 10, 10])
    rows += _history("deleted_game", [10] * 7)
    rows += _history("excluded_game", [10] * 7)
    catalog = (["steady", "one_quiet_day", "played_now", "test_only_now", "new_20", "new_19", "first_0121",
                "retired", "excluded_game", "never_played"], ["deleted_game"])
    got = _run(spark, rows, catalog, InactivityRule(excluded_games=("excluded_game",)))
    assert got == {
        "steady": ("established", 10.0),
        "test_only_now": ("established", 10.0),
        "new_20": ("new release", 0.8),
    }


def test_one_covered_day_is_not_enough(spark):
    rows = _history("steady", [10])[1:]
    got = _run(spark, rows, (["steady"], []))
    assert got == {}


def test_windows():
    assert (W.window.start, W.window.end) == (ts("2024-01-29T11:00:00"), ts("2024-01-29T12:00:00"))
    assert (W.previous_day.start, W.previous_day.end) == (ts("2024-01-28T11:00:00"), ts("2024-01-29T11:00:00"))
