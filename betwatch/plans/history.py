"""History jobs: backtests and replays of the detectors over a period.

Each job scans the feed once for the whole period; per-tick windows are
window-function frames over bucket indexes (see ``operators.backtest``).
Periods default to the span of the feed's creation times.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from betwatch.config import TOTAL_GAME_TYPE, RtpRule, VolumeRule
from betwatch.functions.expr import as_utc, half_even_ratio, in_period, number_label
from betwatch.operators import backtest as B
from betwatch.operators.feed import bet_feed, exclude_test_casinos, is_placed, placed_bets, with_game_name
from betwatch.operators.quality import with_test_flag
from betwatch.operators.rollups import minute_rollup, rollup_bet_rows
from betwatch.operators.rtp import settled_bets, tier_sql, winners_to_clear
from betwatch.operators.volume import monitored_breaches, score_volume
from betwatch.plans.rollups import write_rollup
from betwatch.sources.storage import ensure_checkpoint_dir, job_dir
from betwatch.sources.tables import PEAK_FEEDS, Tables

TICK_S = 300


def _bounds(feed: DataFrame, start, end, seconds: int, end_inclusive: bool) -> tuple[Column, Column]:
    """First and last tick index of ``[start, end]`` (or ``[start, end)``),
    defaulting to the feed's creation span, as literal or scalar columns."""
    b = B.span_bounds(feed)
    if start is not None:
        lo = F.lit(B.literal_index(start, seconds, ceil=True))
    else:
        lo = b.select(B.bucket_index("lo", seconds)).scalar()
    if end is not None:
        on_tick = as_utc(end).timestamp() % seconds == 0
        hi = F.lit(B.literal_index(end, seconds) - int(on_tick and not end_inclusive))
    else:
        hi = b.select(B.bucket_index("hi", seconds) + int(end_inclusive)).scalar()
    return lo, hi


FEED_COLUMNS = ["bet_id", "created_at", "synced_at", "game_id", "casino_id", "bet_size"]


def _raw(t: Tables) -> DataFrame:
    return bet_feed(t.slot_actions, t.live_bets, ["created_at"])


def _reaching(t: Tables, start, end) -> DataFrame:
    """Rows that the volume rule can look at in a period."""
    feed = bet_feed(t.slot_actions, t.live_bets, FEED_COLUMNS)
    rule = VolumeRule()
    # The first tick's quarter hour can end a lag and nearly another quarter before it.
    reach = rule.baseline_span + rule.gap + 2 * rule.bucket + rule.lag
    return feed.where(in_period("created_at", None if start is None else as_utc(start) - reach, end))


def _monitored(t: Tables, start=None, end=None) -> DataFrame:
    return exclude_test_casinos(placed_bets(_reaching(t, start, end)), t.casinos)


def volume_backtest(spark: SparkSession, data_dir: str, start: datetime | str | None = None,
                    end: datetime | str | None = None) -> DataFrame:
    """The raw-row volume rule at every quarter-hour end of the period, for
    every game and the platform total, from one scan of the feed."""
    t = Tables(spark, data_dir)
    rule = VolumeRule()
    ensure_checkpoint_dir(spark)
    # Rows that do not count still set the span, so the quarters hold both.
    quarters = with_test_flag(_reaching(t, start, end), t.casinos).groupBy(
        "game_type", "game_id", B.bucket_index("created_at", B.QUARTER_S).alias("b")
    ).agg(F.count_if(is_placed() & ~F.col("is_test")).alias("n"), F.array(F.min("created_at"), F.max("created_at")).alias("span"))
    quarters = quarters.checkpoint()
    counts = B.with_total(quarters.where("n > 0").drop("span"), ["b"], ["n"])
    first, last = _bounds(quarters.select(F.explode("span").alias("created_at")), start, end, B.QUARTER_S, True)
    series = score_volume(B.volume_series(counts, first, last, rule), rule)
    return series.select(
        "tick_end", "game_type", "game_id", F.col("cur_bets").alias("current_bets"),
        F.col("base_bets").alias("baseline_bets"), "pct_of_baseline", "breach",
    )


def distinct_quarter_counts(rows: DataFrame) -> DataFrame:
    b = B.bucket_index("created_at", B.QUARTER_S).alias("b")
    per_bet = rows.select("game_type", "game_id", "bet_id", b).distinct()
    counts = per_bet.groupBy("game_type", "game_id", "b").agg(F.count(F.lit(1)).alias("n"))
    return B.with_total(counts, ["b"], ["n"])


def _tick_bounds(feed: DataFrame, start, end) -> tuple[Column, Column]:
    """``start`` and ``end`` in microseconds, by default the feed's first
    creation time floored to a tick and its last."""
    tick = TICK_S * 1_000_000
    span = B.span_bounds(feed).select((F.floor(F.unix_micros("lo") / tick) * tick).alias("lo"), F.unix_micros("hi").alias("hi"))
    return (span.select("lo").scalar() if start is None else F.unix_micros(F.lit(as_utc(start))),
            span.select("hi").scalar() if end is None else F.unix_micros(F.lit(as_utc(end))))


def _volume_quarters(counts: DataFrame, start: Column, end: Column, rule: VolumeRule,
                     key: Sequence[str] = B.GAME) -> DataFrame:
    """Current and baseline bets at every quarter hour that a tick of the period uses."""
    quarter = B.QUARTER_S * 1_000_000
    first, last = F.floor(start / quarter) - 1, F.floor(end / quarter)
    return B.volume_series(counts, first, F.greatest(first, last), rule, key)


def _at_volume_ticks(quarters: DataFrame, start: Column, end: Column, rule: VolumeRule, tick_s: int = TICK_S) -> DataFrame:
    lag = int(rule.lag.total_seconds()) * 1_000_000
    return B.at_ticks(quarters, F.unix_micros("tick_end") + lag, start, end, tick_s, B.QUARTER_S)


def volume_tick_scores(counts: DataFrame, start: Column, end: Column, rule: VolumeRule, tick_s: int = TICK_S) -> DataFrame:
    """The volume rule at every tick ``k`` of the period, for every game and
    the platform total, from distinct bets per quarter hour."""
    scored = score_volume(_volume_quarters(counts, start, end, rule), rule)
    return _at_volume_ticks(scored, start, end, rule, tick_s)


def volume_alert_replay(spark: SparkSession, data_dir: str, start: datetime | str | None = None,
                        end: datetime | str | None = None, excluded_games: tuple[str, ...] = (),
                        feeds: dict[str, str] | None = None) -> DataFrame:
    """When the rollup volume alert would have fired over a period, with its
    one-hour pending time, evaluated every 5 minutes. ``feeds`` names feeds
    that are stored under other names."""
    t = Tables(spark, data_dir, **(feeds or {}))
    rule = VolumeRule(excluded_games=tuple(excluded_games))
    first, last = _tick_bounds(_raw(t), start, end)
    counts = distinct_quarter_counts(_monitored(t, start, end))
    ticks = monitored_breaches(volume_tick_scores(counts, first, last, rule), rule)
    last_tick = F.ceil((last - first) / (TICK_S * 1_000_000)) - 1
    return B.replay_runs(ticks.withColumnRenamed("pct_of_baseline", "pct"), TICK_S, 3600, last_tick,
                         F.min("pct").alias("min_pct"), origin_us=first)


def casino_outages(spark: SparkSession, data_dir: str, start: datetime | str | None = None,
                   end: datetime | str | None = None, pending_s: int = 3600,
                   feeds: dict[str, str] = PEAK_FEEDS) -> DataFrame:
    """When a single casino's integration went down: its bets over all games
    stayed below a quarter of their average of the previous day for an hour.

    Evaluated every 5 minutes from ``start``, with the windows and gates of the
    volume rule. The feeds are reduced to a minute rollup, which is stored below
    the shared folder; all counts come from it.
    """
    t = Tables(spark, data_dir, **feeds)
    rule = VolumeRule()
    path = f"{job_dir(spark, 'casino_outages', data_dir, start, end, feeds)}/minute_rollup"
    write_rollup(minute_rollup(_reaching(t, start, end)), path)
    first, last = _tick_bounds(_raw(t), start, end)
    bets = exclude_test_casinos(rollup_bet_rows(spark.read.parquet(path)), t.casinos)
    counts = bets.groupBy("casino_id", B.bucket_index("created_at", B.QUARTER_S).alias("b")).agg(
        F.count_distinct("game_type", "bet_id").alias("n"))
    quarters = _volume_quarters(counts, first, last, rule, ["casino_id"]).where(
        F.col("base_bets") >= rule.min_baseline * rule.baseline_buckets)
    pct = F.col("cur_bets") * (100.0 * rule.baseline_buckets) / F.col("base_bets")
    down = quarters.withColumn("pct", pct).where(F.col("pct") < rule.game_threshold_pct)
    last_tick = F.ceil((last - first) / (TICK_S * 1_000_000)) - 1
    return B.replay_runs(_at_volume_ticks(down, first, last, rule), TICK_S, pending_s, last_tick,
                         F.min("pct").alias("min_pct"), ["casino_id"], first)


def volume_arrival_replay(spark: SparkSession, data_dir: str, start: datetime | str | None = None,
                          end: datetime | str | None = None, excluded_games: tuple[str, ...] = ()) -> DataFrame:
    """The rollup volume alert every 5 minutes on the bets that had arrived by
    each tick, as a continuously fed monitor would have seen them, computed
    in batch over a period.

    Late bets are missing at the ticks before their arrival and counted
    from the first tick after it.
    """
    t = Tables(spark, data_dir)
    rule = VolumeRule(excluded_games=tuple(excluded_games))
    rows = _monitored(t, start, end)
    bets = rows.groupBy("game_type", "game_id", "bet_id").agg(
        F.min("created_at").alias("created_at"), F.min("synced_at").alias("visible_at")
    )
    k_first, k_last = _bounds(_raw(t), start, end, TICK_S, False)
    series = B.arrival_series(bets, k_first, k_last, TICK_S, rule)
    out = with_game_name(monitored_breaches(score_volume(series, rule), rule), t.game_names)
    return out.select(
        "tick", "game_id", "game_name", "game_type",
        number_label(F.col("threshold")).alias("threshold_pct"), "pct_of_baseline",
    )


PAYOUT_COLUMNS = ["bet_id", "version", "created_at", "game_id", "casino_id", "player_id", "currency", "bet_eur",
                  "win_eur", "status", "free_spins"]


def rtp_backtest(spark: SparkSession, data_dir: str, start: datetime | str | None = None,
                 end: datetime | str | None = None) -> DataFrame:
    """Hourly RTP breaches over a period, with and without removing the top
    winner, per feed and window.

    The player-hour totals are read by several branches, so they are
    checkpointed once to the shared checkpoint folder.
    """
    t = Tables(spark, data_dir)
    rule = RtpRule()
    feed = bet_feed(t.slot_actions, t.live_bets, PAYOUT_COLUMNS)
    earliest = None if start is None else as_utc(start) - timedelta(hours=25)
    ensure_checkpoint_dir(spark)
    span = B.span_bounds(feed)
    feed = feed.where(in_period("created_at", earliest, end))
    hourly = B.player_buckets(settled_bets(feed, t.casinos, t.currencies)).checkpoint()
    if start is not None:
        first = F.lit(B.literal_index(start, 3600) + 1)
    else:
        first = span.select(B.bucket_index("lo", 3600) + 1).scalar()
    if end is not None:
        last = F.lit(B.literal_index(end, 3600))
    else:
        last = span.select(B.bucket_index("hi", 3600) + 1).scalar()
    n_ticks = F.greatest(last - first + 1, F.lit(0))
    counts = B.rtp_breach_counts(hourly, first, last, rule)
    skeleton = spark.createDataFrame(
        [(gt, tier.window) for gt in ("slot", "live") for tier in rule.tiers], "game_type string, window string"
    )
    out = skeleton.join(counts, ["game_type", "window"], "left")
    return out.select(
        "game_type", "window", n_ticks.cast("long").alias("ticks"),
        F.coalesce("breach_raw", F.lit(0)).cast("long").alias("breach_raw"),
        F.coalesce("breach_ex_top", F.lit(0)).cast("long").alias("breach_ex_top"),
    )


def payout_tick_scores(quarters: DataFrame, start: Column, end: Column, rule: RtpRule, tick_s: int = TICK_S) -> DataFrame:
    """Scores of all game windows that pass their gates, at every tick ``k``,
    from the players' totals per quarter hour (stored, as they are read often)."""
    quarter = B.QUARTER_S * 1_000_000
    first = F.floor(start / quarter)
    scored = B.gated_rtp_scores(quarters, first, F.greatest(first, F.floor(end / quarter)), rule, B.QUARTER_S)
    return B.at_ticks(scored, F.col("e") * quarter, start, end, tick_s, B.QUARTER_S)


def _player_quarters(t: Tables, start, end, rule: RtpRule) -> tuple[DataFrame, Column, Column]:
    """The players' totals per quarter hour that the payout rule looks at in a
    period, and the bounds of the period. All windows end on quarter hours, so
    each quarter is scored once and serves the ticks that fall into it."""
    feed = bet_feed(t.slot_actions, t.live_bets, PAYOUT_COLUMNS)
    ensure_checkpoint_dir(t.spark)
    reach = rule.bucket + timedelta(hours=max(tier.hours for tier in rule.tiers))
    rows = feed.where(in_period("created_at", None if start is None else as_utc(start) - reach, end))
    quarters = B.player_buckets(settled_bets(rows, t.casinos, t.currencies), B.QUARTER_S).checkpoint()
    return quarters, *_tick_bounds(feed, start, end)


def _payout_alerts(quarters: DataFrame, start: Column, end: Column, rule: RtpRule) -> DataFrame:
    """Payout alerts that fired, with the highest payout of each and when it was first seen."""
    ticks = payout_tick_scores(quarters, start, end, rule)
    hits = ticks.where(F.col("ex_units") > F.col("threshold") * 10000).select(
        "game_type", "game_id", "window", half_even_ratio("raw_units", "10000", 2).alias("pct"), "k"
    )
    last_tick = F.ceil((end - start) / (TICK_S * 1_000_000)) - 1
    worst = F.max(F.struct("pct", (-F.col("k")).alias("earliest"))).alias("worst")
    runs = B.replay_runs(hits, TICK_S, 900, last_tick, worst, ["game_type", "game_id", "window"], start)
    return runs.select(
        *[c for c in runs.columns if c != "worst"], F.col("worst.pct").alias("max_rtp_pct"),
        F.timestamp_micros(start - F.col("worst.earliest") * (TICK_S * 1_000_000)).alias("worst_at"),
    )


def rtp_alert_replay(spark: SparkSession, data_dir: str, start: datetime | str | None = None,
                     end: datetime | str | None = None, feeds: dict[str, str] = PEAK_FEEDS) -> DataFrame:
    """When the payout alert would have fired over a period, with its
    15-minute pending time, evaluated every 5 minutes from ``start``.
    ``feeds`` names the stored feeds, by default those of the recorded busy
    period."""
    rule = RtpRule()
    return _payout_alerts(*_player_quarters(Tables(spark, data_dir, **feeds), start, end, rule), rule).drop("worst_at")


def rtp_alert_triage(spark: SparkSession, data_dir: str, feeds: dict[str, str] = PEAK_FEEDS) -> DataFrame:
    """Whether a few lucky players, one casino or the game itself caused each
    payout alert that fired.

    Looks at the alert's window when its payout was highest: how many winners,
    largest first, it takes to explain the payout, which casino lost most, and
    what the game paid at all other casinos.
    """
    rule = RtpRule()
    quarters, start, end = _player_quarters(Tables(spark, data_dir, **feeds), None, None, rule)
    alert = ["game_type", "game_id", "window", "first_breach", "worst_at"]
    last = B.bucket_index("worst_at", B.QUARTER_S) - 1
    length = F.expr(tier_sql(rule, lambda tier: str(tier.hours * 3600 // B.QUARTER_S)))
    looked_at = _payout_alerts(quarters, start, end, rule).select(*alert, F.explode(F.sequence(last - length + 1, last)).alias("h"))
    players = quarters.join(looked_at, ["game_type", "game_id", "h"]).groupBy(*alert, "casino_id", "player_id").agg(
        F.sum("bet_eur").alias("bet_eur"), F.sum("win_eur").alias("win_eur")).checkpoint()

    casinos = players.groupBy(*alert, "casino_id").agg(
        F.sum("bet_eur").alias("bet_eur"), F.sum("win_eur").alias("win_eur"),
        F.count_if(F.col("bet_eur") > 0).alias("players"), F.count_if(F.col("win_eur") > F.col("bet_eur")).alias("winners"),
    )
    games = casinos.groupBy(*alert).agg(
        *[F.sum(c).alias(c) for c in ("bet_eur", "win_eur", "players", "winners")],
        F.min(F.struct((F.col("bet_eur") - F.col("win_eur")).alias("kept"), "casino_id", "bet_eur", "win_eur")).alias("worst"),
    )
    elsewhere = "100 * CAST(win_eur - worst.win_eur AS DOUBLE) / CAST(nullif(bet_eur - worst.bet_eur, 0) AS DOUBLE)"
    return games.join(winners_to_clear(players, games, alert, rule), alert).select(
        *alert, "players", "winners", "winners_to_clear", "worst.casino_id", F.expr(elsewhere).alias("rtp_ex_casino_pct"))


def alert_limit_tuning(spark: SparkSession, data_dir: str, start: datetime | str | None = None,
                       end: datetime | str | None = None, payout_limits: Sequence[int] = range(100, 201, 5),
                       volume_limits: Sequence[int] = range(5, 100, 5), feeds: dict[str, str] = PEAK_FEEDS) -> DataFrame:
    """How often the payout and the volume alert would have breached and fired
    over a period under each candidate limit (percent).

    The feeds are scored once; every scored tick then counts for the limits
    that it breaches. Gates and pending times are those of the live rules.
    """
    t = Tables(spark, data_dir, **feeds)
    rtp, volume = RtpRule(), VolumeRule()
    quarters, first, last = _player_quarters(t, start, end, rtp)
    payout = payout_tick_scores(quarters, first, last, rtp)
    counts = distinct_quarter_counts(_monitored(t, start, end))
    drops = volume_tick_scores(counts, first, last, volume).where("passes_gate")

    def hits(ticks: DataFrame, name: str, scope: str, limits: Sequence[int], breached: str) -> DataFrame:
        candidates = f"filter(array({', '.join(map(str, limits))}), limit_pct -> {breached})"
        return ticks.select(F.lit(name).alias("rule_name"), F.expr(scope).alias("scope"), "game_type", "game_id", "k",
                            F.expr(f"explode({candidates})").alias("limit_pct"))

    breaches = hits(payout, "game_rtp_spike", "window", payout_limits, "ex_units > limit_pct * 10000L").unionByName(
        hits(drops, "bet_volume_drop", f"IF(game_type = '{TOTAL_GAME_TYPE}', 'platform', 'game')", volume_limits,
             f"cur_bets * {100 * volume.baseline_buckets} < limit_pct * base_bets"))
    runs = B.tick_runs(breaches, ["rule_name", "scope", "game_type", "game_id", "limit_pct"])
    fired = f"(k1 - k0) * {TICK_S} >= IF(rule_name = 'game_rtp_spike', 900, 3600)"
    counts = runs.groupBy("rule_name", "scope", "limit_pct").agg(
        F.expr("sum(k1 - k0 + 1)").alias("breach_ticks"),
        F.expr(f"count_if({fired})").alias("alerts"),
        F.expr(f"count(DISTINCT IF({fired}, struct(game_type, game_id), NULL))").alias("games"),
    )
    tried = [("game_rtp_spike", tier.window, p) for tier in rtp.tiers for p in payout_limits]
    tried += [("bet_volume_drop", scope, p) for scope in ("game", "platform") for p in volume_limits]
    limits = spark.createDataFrame(tried, "rule_name string, scope string, limit_pct int")
    return limits.join(counts, ["rule_name", "scope", "limit_pct"], "left").na.fill(0, ["breach_ticks", "alerts", "games"])


def volume_alert_triage(spark: SparkSession, data_dir: str, feeds: dict[str, str] = PEAK_FEEDS) -> DataFrame:
    """Which casinos lost the bets of every volume alert that fired: one
    casino points at its integration, all of them at the game.

    Per alert and casino: the bets expected in the outage (from the day that
    ends an hour before it), those that came, and the casino's share of the
    loss. Alerts are spread over the quarter hours they look at, so the join
    with the quarterly counts is on equal keys.
    """
    quarter = B.QUARTER_S
    t = Tables(spark, data_dir, **feeds)
    bets = _monitored(t).select("game_type", "game_id", F.coalesce("casino_id", F.lit("")).alias("casino_id"), "bet_id",
                                B.bucket_index("created_at", quarter).alias("b")).distinct()
    counts = B.with_total(bets.groupBy("game_type", "game_id", "casino_id", "b").agg(F.count("*").alias("n")),
                          ["casino_id", "b"], ["n"])
    lag = int(VolumeRule().lag.total_seconds())
    first = F.floor((F.unix_seconds("first_breach") - lag) / quarter)
    fired = F.floor((F.unix_seconds("fired_at") - lag) / quarter)
    alert = ["game_type", "game_id", "first_breach", "fired_at"]
    alerts = volume_alert_replay(spark, data_dir, feeds=feeds).select(*alert, first.alias("f"), fired.alias("a"))
    looked_at = alerts.select(*alert, (F.col("a") - F.col("f") + 1).alias("quarters"), F.inline(F.concat(
        F.transform(F.sequence(F.col("f") - 1, F.col("a") - 1), lambda b: F.struct(b.alias("b"), F.lit(True).alias("outage"))),
        F.transform(F.sequence(F.col("f") - 101, F.col("f") - 6), lambda b: F.struct(b.alias("b"), F.lit(False).alias("outage"))),
    )))
    casinos = looked_at.join(counts, ["game_type", "game_id", "b"]).groupBy(*alert, "quarters", "casino_id").agg(
        F.expr("sum(IF(outage, 0, n))").alias("base"), F.expr("sum(IF(outage, n, 0))").alias("actual_bets")
    )
    lost = casinos.withColumn("lost", F.expr("quarters * base - 96 * actual_bets"))
    total = F.sum("lost").over(Window.partitionBy(*alert))
    share = half_even_ratio("100 * abs(lost)", "abs(total)", 2) * F.signum("lost") * F.signum("total") + F.lit(0.0)
    return lost.withColumn("total", total).select(
        *alert, "casino_id", F.expr("quarters * base / 96.0D").alias("expected_bets"), "actual_bets",
        share.alias("lost_share_pct"),
    )
