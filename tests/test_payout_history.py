"""Payout scores of overlapping windows: right for every window end, and
without more rows the more windows overlap."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest

from betwatch.config import RtpRule, RtpTier
from betwatch.operators.backtest import gated_rtp_scores

BUCKETS = ("game_type string, game_id string, casino_id string, player_id string, h long, "
           "bet_eur decimal(28,4), win_eur decimal(28,4), bets long")
# Windows of the live rule without its volume gates.
OPEN = RtpRule(tiers=tuple(RtpTier(f"{h}h", h, 100.0, 0, 0, 0, 0, 0, 0) for h in (4, 12, 24)))


def _buckets(spark, rows):
    rows = [("slot", game, "wl_1", player, h, Decimal(bet), Decimal(win), 1) for game, player, h, bet, win in rows]
    return spark.createDataFrame(rows, BUCKETS)


def _most_rows(df) -> int:
    """Rows that the busiest operator of an executed plan made."""
    def walk(node) -> int:
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return walk(node.executedPlan())
        if kind.endswith("QueryStageExec"):
            return walk(node.plan())
        metrics, children = node.metrics(), node.children()
        own = metrics.apply("numOutputRows").value() if metrics.contains("numOutputRows") else 0
        return max([own, *(walk(children.apply(i)) for i in range(children.size()))])

    return walk(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize("hours", [30, 90])
def test_every_window_end_has_its_players_and_top_winner(spark, hours):
    rng = random.Random(hours)
    # Made-up players, who play in some hours and pause in others, at times without a stake.
    rows = [(game, f"p{p}", h, rng.choice([0, 1, 5]), rng.choice([0, 0, 3, 20]))
            for game in ("a", "b") for p in range(8) for h in sorted(rng.sample(range(hours), 9))]
    got = {(r.game_id, r.window, r.e): (r.players, int(r.top_net_win))
           for r in gated_rtp_scores(_buckets(spark, rows), 3, hours + 10, OPEN).collect()}
    want = {}
    for game in ("a", "b"):
        for n in (4, 12, 24):
            for e in range(3, hours + 11):
                stake, net = {}, {}
                for g, p, h, bet, win in rows:
                    if g == game and e - n <= h < e:
                        stake[p], net[p] = stake.get(p, 0) + bet, net.get(p, 0) + win - bet
                if sum(stake.values()) > 0:
                    want[game, f"{n}h", e] = sum(s > 0 for s in stake.values()), max([0, *net.values()])
    assert got == want


def test_overlapping_windows_do_not_multiply_the_players(spark):
    n = 4000
    rows = [("a", f"p{p}", p % 3, 1, 2) for p in range(n)]
    scores = gated_rtp_scores(_buckets(spark, rows), 1, 27, OPEN)
    assert len(scores.collect()) == 6 + 14 + 26
    # Four marks a player and window length, however many of the windows overlap.
    assert _most_rows(scores) <= 4 * len(OPEN.tiers) * n
