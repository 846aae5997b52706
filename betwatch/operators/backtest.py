"""Backtests: the detectors evaluated at every tick of a period, in one scan.

Re-running a detector per tick would scan the feed once per tick. Instead
the feed is reduced once to small per-bucket counts, and every tick's
windows are range frames over the bucket index (a window function), so a
backtest over a year costs one scan of that year.

Tick grids are built from the bucket index with ``sequence`` and
``explode``; a tick with no data still gets a row where the rule needs one
(absence is what a volume drop is).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from betwatch.config import TOTAL_GAME_ID, TOTAL_GAME_TYPE, RtpRule, VolumeRule
from betwatch.functions.expr import as_utc
from betwatch.operators.rtp import game_window_totals, rtp_scores, unpivot_windows

QUARTER_S = 900
GAME = ["game_type", "game_id"]


def bucket_index(col: str | Column, seconds: int) -> Column:
    """Index of the ``seconds``-long bucket holding a timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(F.unix_micros(c) / (seconds * 1_000_000)).cast("long")


def index_time(idx: str | Column, seconds: int) -> Column:
    c = F.col(idx) if isinstance(idx, str) else idx
    return F.timestamp_seconds(c * seconds)


def with_total(counts: DataFrame, key: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """Add the platform-total series: per ``key`` sums over all games.

    Each row is added to its game and to the total in one aggregation, so
    ``counts`` is computed once.
    """
    total = F.struct(F.lit(TOTAL_GAME_TYPE).alias("game_type"), F.lit(TOTAL_GAME_ID).alias("game_id"), *key, *value_cols)
    both = counts.select(F.inline(F.array(F.struct(*GAME, *key, *value_cols), total)))
    return both.groupBy(*GAME, *key).agg(*[F.sum(c).cast("long").alias(c) for c in value_cols])


def volume_series(bucket_counts: DataFrame, first_tick: Column, last_tick: Column,
                  rule: VolumeRule = VolumeRule(), key: Sequence[str] = GAME) -> DataFrame:
    """Current and baseline counts per ``key`` (a game) at every quarter-hour tick.

    ``bucket_counts``: the ``key``, ``b`` and ``n``, with ``b`` the quarter
    index and ``n`` its count. A tick ``e`` (end of quarter ``e - 1``) has
    ``cur = n[e-1]`` and ``base = sum(n[e-101 .. e-6])``: the 24 h ending
    one hour before the current quarter. Ticks run from ``first_tick`` to
    ``last_tick`` (quarter indexes). Rows without any count in either
    window are dropped.
    """
    q = int(rule.bucket.total_seconds())
    gap = int(rule.gap.total_seconds()) // q
    span = int(rule.baseline_span.total_seconds()) // q
    games = bucket_counts.select(*key).distinct()
    ticks = games.select(*key, F.explode(F.sequence(first_tick, last_tick)).alias("b")).withColumn(
        "n", F.lit(0).cast("long")
    ).withColumn("tick", F.lit(True))
    events = bucket_counts.select(*key, "b", F.col("n").cast("long"), F.lit(False).alias("tick"))
    rows = ticks.unionByName(events)
    w = Window.partitionBy(*key).orderBy("b")
    cur = F.sum("n").over(w.rangeBetween(-1, -1))
    base = F.sum("n").over(w.rangeBetween(-(span + gap + 1), -(gap + 2)))
    out = rows.select(*key, "b", "tick", F.coalesce(cur, F.lit(0)).alias("cur_bets"),
                      F.coalesce(base, F.lit(0)).alias("base_bets"))
    out = out.where(F.col("tick") & ((F.col("cur_bets") > 0) | (F.col("base_bets") > 0)))
    return out.select(*key, index_time("b", q).alias("tick_end"), F.col("cur_bets").cast("long"),
                      F.col("base_bets").cast("long"))


def _end_grid(keys: DataFrame, first_end, last_end) -> DataFrame:
    return keys.select("*", F.explode(F.sequence(F.lit(first_end) if isinstance(first_end, int) else first_end,
                                                 F.lit(last_end) if isinstance(last_end, int) else last_end)).alias("e"))


def player_buckets(bets: DataFrame, seconds: int = 3600) -> DataFrame:
    """Stake, win and bets per feed x game x player x bucket index ``h``; a
    bucket is ``seconds`` long."""
    return bets.groupBy(*GAME, "casino_id", "player_id", bucket_index("created_at", seconds).alias("h")).agg(
        F.sum("bet_eur").alias("bet_eur"), F.sum("win_eur").alias("win_eur"), F.count(F.lit(1)).alias("bets")
    )


def rtp_breach_counts(hourly: DataFrame, first_end, last_end, rule: RtpRule = RtpRule()) -> DataFrame:
    """Per feed and window: breaching (end, game) pairs over all hourly ends
    in ``[first_end, last_end]`` (hour indexes), with and without removing
    the top winner."""
    return gated_rtp_scores(hourly, first_end, last_end, rule).groupBy("game_type", "window").agg(
        F.count_if(F.col("raw_units") > F.col("threshold") * 10000).alias("breach_raw"),
        F.count_if(F.col("ex_units") > F.col("threshold") * 10000).alias("breach_ex_top"),
    )


def gated_rtp_scores(buckets: DataFrame, first_end, last_end, rule: RtpRule = RtpRule(),
                     seconds: int = 3600) -> DataFrame:
    """RTP scores of every game window that passes its gates, for all window
    ends ``e`` in ``[first_end, last_end]`` (bucket indexes).

    ``buckets`` is :func:`player_buckets` of the settled real-money bets
    (newest versions), in buckets of ``seconds``. It is read several times, so
    callers should materialise it.

    * Stakes, wins and bets per game and end are range frames over the sums
      per game and bucket.
    * Paying players and the top winner come from :func:`_player_marks`, which
      are summed up per game and end where they arise: the players' rows are
      shuffled once, however many windows overlap.

    The result equals scoring every end like the live detector.
    """
    length = {t.window: t.hours * 3600 // seconds for t in rule.tiers}

    # Game sums per window end.
    game_sums = buckets.groupBy(*GAME, "h").agg(
        F.sum("bet_eur").alias("bet_eur"), F.sum("win_eur").alias("win_eur"), F.sum("bets").alias("bets")
    )
    grid = _end_grid(game_sums.select(*GAME).distinct(), first_end, last_end)
    rows = grid.select(*GAME, F.col("e").alias("h"), F.lit(True).alias("_tick"),
                       F.lit(None).cast("decimal(28,4)").alias("bet_eur"),
                       F.lit(None).cast("decimal(28,4)").alias("win_eur"), F.lit(None).cast("long").alias("bets"))
    rows = rows.unionByName(game_sums.select(*GAME, "h", F.lit(False).alias("_tick"),
                                              F.col("bet_eur").cast("decimal(28,4)"),
                                              F.col("win_eur").cast("decimal(28,4)"), F.col("bets").cast("long")))
    w = Window.partitionBy(*GAME).orderBy("h")
    sums = []
    for t in rule.tiers:
        frame = w.rangeBetween(-length[t.window], -1)
        sums.append(F.struct(
            F.lit(t.window).alias("window"),
            F.coalesce(F.sum("bet_eur").over(frame), F.lit(0).cast("decimal(28,4)")).alias("bet_eur"),
            F.coalesce(F.sum("win_eur").over(frame), F.lit(0).cast("decimal(28,4)")).alias("win_eur"),
            F.coalesce(F.sum("bets").over(frame), F.lit(0)).cast("long").alias("actions"),
        ))
    totals = rows.select(*GAME, "h", "_tick", F.array(*sums).alias("_w")).where(F.col("_tick"))
    totals = totals.select(*GAME, F.col("h").alias("e"), F.inline("_w"))

    # Paying players and the top winner per window end.
    windows = F.array(*[F.lit(t.window) for t in rule.tiers])
    ticks = grid.select(*GAME, F.explode(windows).alias("window"), F.col("e").alias("k"), F.lit(0).alias("d"),
                        F.lit(None).cast("decimal(28,4)").alias("net"), F.lit(True).alias("_tick"))
    marks = _player_marks(buckets, first_end, last_end, length).withColumn("_tick", F.lit(False))
    ends = ticks.unionByName(marks).groupBy(*GAME, "window", "k").agg(
        F.sum("d").alias("d"), F.max("net").alias("net"), F.max("_tick").alias("_tick"))
    run = Window.partitionBy(*GAME, "window").orderBy("k")
    players = ends.select(
        *GAME, "window", F.col("k").alias("e"), "_tick", F.sum("d").over(run).alias("players"),
        F.coalesce("net", F.lit(0)).cast("decimal(28,4)").alias("top_net_win"),
    ).where("_tick").drop("_tick")
    games = totals.where(F.col("bet_eur") > 0).join(players, [*GAME, "window", "e"])
    return rtp_scores(games, rule).where("gates_ok")


def _player_marks(buckets: DataFrame, first_end, last_end, length: dict[str, int]) -> DataFrame:
    """What players add to the windows of their game: ``window, k, d, net``.

    Summing ``d`` up to end ``k`` gives the paying players of the window that
    ends there, and the largest ``net`` at ``k`` is its top net win, if any
    player won. ``length`` names the windows and their number of buckets.

    A player's net win changes only when a bucket enters or leaves the window.
    Between two changes it holds for a stretch of ends, which two spans of a
    power of two cover. Players share these spans, so only the largest win of
    each span is shuffled and spread over its ends.
    """
    player = Window.partitionBy(*GAME, "casino_id", "player_id").orderBy("h")
    h, following = F.col("h"), F.col("next_h")
    rows = buckets.select(*GAME, "casino_id", "player_id", "h", (F.col("win_eur") - F.col("bet_eur")).alias("net"),
                          F.when(F.col("bet_eur") > 0, h).alias("paid_h"))
    rows = rows.select("*", F.lead("h").over(player).alias("next_h"), F.max("paid_h").over(
        player.rowsBetween(Window.unboundedPreceding, -1)).alias("paid_before"))

    def mark(window: str, lo: Column, hi: Column, net: Column, d: int | Column) -> Column:
        return F.struct(F.lit(window).alias("window"), lo.alias("lo"), hi.alias("hi"),
                        net.cast("decimal(28,4)").alias("net"), F.lit(d).alias("d"))

    marks = []
    for window, n in length.items():
        entered, left = player.rangeBetween(1 - n, 0), player.rangeBetween(1, n)
        none = F.lit(None)
        # A paying bucket adds the ends that the paying bucket before it does not reach.
        paying = F.greatest(F.col("paid_h") + 1, F.col("paid_before") + n + 1)
        marks += [
            mark(window, h + 1, F.least(following + 1, F.min("h").over(entered) + n + 1), F.sum("net").over(entered), 0),
            mark(window, h + n + 1, F.least(following + n + 1, F.last("next_h").over(left) + 1), F.sum("net").over(left), 0),
            mark(window, F.when(F.col("paid_h").isNotNull(), paying), none.cast("long"), none, 1),
            mark(window, F.col("paid_h") + n + 1, none.cast("long"), none, -1),
        ]
    marks = rows.select(*GAME, F.array(*marks).alias("marks")).select(*GAME, F.inline("marks"))
    first, last = [F.lit(x) if isinstance(x, int) else x for x in (first_end, last_end)]
    stretch = F.col("net") > 0
    marks = marks.where(stretch | ((F.col("d") != 0) & F.col("lo").isNotNull())).select(
        *GAME, "window", "net", "d", F.when(stretch, F.greatest("lo", first)).otherwise(F.col("lo")).alias("lo"),
        F.least("hi", last + 1).alias("hi"),
    ).where(F.col("net").isNull() | (F.col("lo") < F.col("hi")))
    span = F.when(F.col("net").isNull(), 1).otherwise(F.expr("shiftleft(1, length(bin(hi - lo)) - 1)"))
    spans = marks.withColumn("span", span).withColumn(
        "k", F.explode(F.when(F.col("net").isNull(), F.array("lo")).otherwise(F.array("lo", F.col("hi") - F.col("span")))))
    spans = spans.groupBy(*GAME, "window", "span", "k").agg(F.sum("d").alias("d"), F.max("net").alias("net"))
    # Where ``d`` is not 0, the span is one end long.
    return spans.select(*GAME, "window", F.explode(F.sequence("k", F.col("k") + F.col("span") - 1)).alias("k"), "d", "net")


def arrival_series(bets: DataFrame, first_tick: Column, last_tick: Column, tick_s: int,
                   rule: VolumeRule = VolumeRule()) -> DataFrame:
    """Current and baseline distinct bets per game at every tick, counting
    only bets that had arrived by the tick.

    ``bets``: one row per distinct bet with ``game_type, game_id, created_at,
    visible_at`` (its first arrival). A bet adds 1 to the current count of
    the ticks whose current quarter holds it and that come at or after its
    arrival, and likewise to the baselines. Each such tick range is written
    as a +1 / -1 pair of events (a difference array), aggregated per game
    and tick, and a running sum over the tick index turns events into
    counts; the work is proportional to bets plus ticks, not their product.
    """
    q = int(rule.bucket.total_seconds())
    lag = int(rule.lag.total_seconds())
    gap = int(rule.gap.total_seconds())
    span = int(rule.baseline_span.total_seconds())

    def tick_at_or_after(seconds: Column) -> Column:
        return F.ceil(seconds / tick_s).cast("long")

    created = F.unix_seconds("created_at")
    bucket_start = F.floor(created / q) * q
    arrival = tick_at_or_after(F.unix_micros("visible_at") / 1_000_000.0)
    # Ticks T whose current quarter is the bet's: floor(T - lag, q) = bucket_end.
    cur_lo = tick_at_or_after(bucket_start + q + lag)
    cur_hi = tick_at_or_after(bucket_start + 2 * q + lag) - 1
    # Ticks whose baseline [E - gap - span - q, E - gap - q) holds the bet.
    base_lo = tick_at_or_after(bucket_start + q + gap + q + lag)
    base_hi = tick_at_or_after(bucket_start + q + gap + q + span + lag) - 1

    def events(lo: Column, hi: Column, name: str) -> DataFrame:
        start = F.greatest(lo, arrival)
        b = bets.select(*GAME, start.alias("s"), hi.alias("t")).where(F.col("s") <= F.col("t"))
        return b.select(*GAME, F.inline(F.array(
            F.struct(F.col("s").alias("k"), F.lit(1).alias(name)),
            F.struct((F.col("t") + 1).alias("k"), F.lit(-1).alias(name)),
        )))

    ev = events(cur_lo, cur_hi, "dc").withColumn("db", F.lit(0)).unionByName(
        events(base_lo, base_hi, "db").withColumn("dc", F.lit(0))
    )
    ev = ev.groupBy(*GAME, "k").agg(F.sum("dc").cast("long").alias("dc"), F.sum("db").cast("long").alias("db"))
    ev = with_total(ev, ["k"], ["dc", "db"])
    games = ev.select(*GAME).distinct()
    grid = games.select(*GAME, F.explode(F.sequence(first_tick, last_tick)).alias("k")).withColumn(
        "dc", F.lit(0).cast("long")).withColumn("db", F.lit(0).cast("long")).withColumn("tick", F.lit(True))
    rows = grid.unionByName(ev.withColumn("tick", F.lit(False)))
    w = Window.partitionBy(*GAME).orderBy("k").rangeBetween(Window.unboundedPreceding, 0)
    out = rows.select(*GAME, "k", "tick", F.sum("dc").over(w).alias("cur_bets"), F.sum("db").over(w).alias("base_bets"))
    out = out.where(F.col("tick") & ((F.col("cur_bets") > 0) | (F.col("base_bets") > 0)))
    return out.select(*GAME, F.timestamp_seconds(F.col("k") * tick_s).alias("tick"), "cur_bets", "base_bets")


def at_ticks(scored: DataFrame, used_from: Column, start: Column, end: Column, tick_s: int, every_s: int) -> DataFrame:
    """Repeat each row for the ticks ``k`` that use it.

    Tick ``k`` is ``start + k * tick_s``, before ``end`` (both in
    microseconds). A row serves the ticks from ``used_from`` until the next
    one takes over ``every_s`` seconds later.
    """
    tick, every = tick_s * 1_000_000, every_s * 1_000_000
    first = F.greatest(F.ceil((used_from - start) / tick), F.lit(0))
    last = F.least(F.ceil((used_from + every - start) / tick), F.ceil((end - start) / tick)) - 1
    return scored.withColumn("k", F.explode(F.when(first <= last, F.sequence(first, last))))


def tick_runs(breaches: DataFrame, key: Sequence[str], *worst: Column) -> DataFrame:
    """Runs of consecutive breaching ticks ``k`` per instance, from ``k0`` to
    ``k1``, with the aggregates ``worst``."""
    w = Window.partitionBy(*key).orderBy("k")
    runs = breaches.withColumn("_run", F.col("k") - F.row_number().over(w))
    return runs.groupBy(*key, "_run").agg(F.min("k").alias("k0"), F.max("k").alias("k1"), *worst).drop("_run")


def replay_runs(breaches: DataFrame, tick_s: int, pending_s: int, last_tick: Column, worst: Column,
                key: Sequence[str] = GAME, origin_us: Column | None = None) -> DataFrame:
    """Runs of consecutive breaching ticks per instance, and when each fired.

    ``breaches``: the instance ``key``, ``k`` (tick index, counted from
    ``origin_us``, by default the epoch) and what ``worst`` aggregates over a
    run. A run fires at its first tick at least ``pending_s`` after its start
    and resolves at the first tick after it (NULL when it reaches the last
    tick). Only runs that fired are returned.
    """
    def time(k: Column) -> Column:
        return F.timestamp_micros((F.lit(0) if origin_us is None else origin_us) + k * (tick_s * 1_000_000))

    g = tick_runs(breaches, key, worst)
    need = -(-pending_s // tick_s)
    return g.where(F.col("k1") - F.col("k0") >= need).select(
        *key,
        time(F.col("k0")).alias("first_breach"),
        time(F.col("k0") + need).alias("fired_at"),
        F.when(F.col("k1") < last_tick, time(F.col("k1") + 1)).alias("resolved_at"),
        *[c for c in g.columns if c not in (*key, "k0", "k1")],
    )


def span_bounds(feed: DataFrame, col: str = "created_at") -> DataFrame:
    """One row: ``lo, hi`` = earliest and latest value of ``col``."""
    return feed.agg(F.min(col).alias("lo"), F.max(col).alias("hi"))


def literal_index(ts: datetime | str, seconds: int, ceil: bool = False) -> int:
    t = as_utc(ts).timestamp()
    return int(-(-t // seconds)) if ceil else int(t // seconds)
