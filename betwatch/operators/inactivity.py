"""Inactive games: a game that is normally played now took no bet for an hour.

Absence cannot be seen in the feed itself, so the check starts from the
games that ever had a bet (their lifecycle) and left-joins what they did in
the window, in the same clock hour on earlier days and in the previous 24
hours; a miss becomes 0. Every branch aggregates to one row per game before
the joins, so the joins are tiny whatever the feed size.

All counts are distinct placed bets outside current test casinos; a game is
``game_id`` alone, both feeds together.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from betwatch.config import InactivityRule
from betwatch.functions.expr import as_utc, half_even_ratio, half_even_sql, ts_sql, utc_date
from betwatch.operators.feed import TimeRange, exclude_games, exclude_test_casinos, in_catalog, placed_bets, trailing_window
from betwatch.operators.rollups import with_test_flag

DAY = timedelta(days=1)


@dataclass(frozen=True)
class InactivityWindows:
    as_of: datetime
    window: TimeRange
    previous_day: TimeRange
    history: TimeRange

    @property
    def today(self):
        return self.as_of.date()


def inactivity_windows(as_of: datetime | str, rule: InactivityRule = InactivityRule()) -> InactivityWindows:
    """``W = [e - 1h, e)`` with ``e = floor_minute(as_of - 2 min)``, the 24 h
    before it and the span of the same-hour windows on earlier days."""
    w = trailing_window(as_of, rule.window, timedelta(minutes=1), rule.lag)
    prev = TimeRange(w.start - DAY, w.start)
    hist = TimeRange(w.start - rule.history_days * DAY, w.end - DAY)
    return InactivityWindows(as_utc(as_of), w, prev, hist)


def monitored_rows(feed: DataFrame, casinos: DataFrame, span: TimeRange | None = None,
                   before: datetime | None = None) -> DataFrame:
    """Placed rows outside current test casinos, optionally time-bounded."""
    rows = feed
    if span is not None:
        rows = rows.where(span.contains("created_at"))
    if before is not None:
        rows = rows.where(f"created_at < {ts_sql(before)}")
    return exclude_test_casinos(placed_bets(rows), casinos)


def game_history(placed: DataFrame, casinos: DataFrame, as_of: datetime | str) -> DataFrame:
    """One scan for the lifecycle and the covered history.

    ``placed`` are placed rows of every casino. Per game: ``first_at`` (its
    earliest placed row, test casinos included, which bounds the history the
    profile can cover), and over rows outside current test casinos created
    before ``as_of``: ``first_bet_day`` and ``bets_yday`` (distinct bets on
    the day before ``as_of``).
    """
    as_of = as_utc(as_of)
    yday = (as_of.date() - DAY).isoformat()
    flagged = with_test_flag(placed, casinos).withColumn("day", utc_date("created_at"))
    real = f"NOT is_test AND created_at < {ts_sql(as_of)}"
    return flagged.groupBy("game_id").agg(
        F.min("created_at").alias("first_at"),
        F.expr(f"min(IF({real}, day, NULL))").alias("first_bet_day"),
        F.expr(f"count(DISTINCT IF({real} AND day = DATE '{yday}', bet_id, NULL))")
        .cast("long").alias("bets_yday"),
    )


def game_history_from_rollups(daily: DataFrame, minute_rollup: DataFrame, as_of: datetime | str) -> DataFrame:
    """:func:`game_history` from the stored rollups instead of the feed.

    ``daily`` is the daily rollup (bets per day, feed, game, test and promo
    flag, by each bet's newest version); ``minute_rollup`` the exact minute
    rollup, whose ``first_at`` gives the earliest placed row it holds. A
    deployment reads these two small tables every few minutes instead of
    scanning the whole feed history; the bets count by newest version, which
    differs from counting every placed version only for a bet whose versions
    disagree on being placed.
    """
    today = as_utc(as_of).date()
    yday = (today - DAY).isoformat()
    real = daily.where(f"NOT is_test AND bets > 0 AND day < DATE '{today.isoformat()}'")
    per_game = real.groupBy("game_id").agg(
        F.min("day").alias("first_bet_day"),
        F.expr(f"CAST(coalesce(sum(IF(day = DATE '{yday}', bets, 0)), 0) AS BIGINT)").alias("bets_yday"),
    )
    first = minute_rollup.groupBy("game_id").agg(F.min("first_at").alias("first_at"))
    return first.join(per_game, "game_id", "full")


def game_lifecycle(history: DataFrame, as_of: datetime | str, w: InactivityWindows,
                   rule: InactivityRule = InactivityRule()) -> DataFrame:
    """``game_id, first_bet_day, bets_yday, stage, covered_days`` for every
    game with a bet.

    A game is a new release when its first bet day is within
    ``new_release_days`` of today, else established. ``covered_days`` is the
    whole days of history before the window, counted from the earliest
    placed row of any casino and at most ``history_days``; it is the same for
    every game. The minimum over all games is a window over the per-game
    rows (one row per game), so the history is aggregated once.
    """
    cutoff = (as_utc(as_of).date() - rule.new_release_days * DAY).isoformat()
    whole = (f"floor((unix_micros({ts_sql(w.window.start)}) - unix_micros(min(first_at) OVER ()))"
             f" / 86400000000)")
    out = history.select(
        "game_id", "first_bet_day", "bets_yday",
        F.expr(f"IF(first_bet_day >= DATE '{cutoff}', 'new release', 'established')").alias("stage"),
        F.expr(f"CAST(least({rule.history_days}, {whole}) AS INT)").alias("covered_days"),
    )
    return out.where("first_bet_day IS NOT NULL")


def window_bets(rows: DataFrame, w: InactivityWindows, rule: InactivityRule = InactivityRule()) -> DataFrame:
    """Distinct bets per game in the previous 24 h (``slot`` 0) and in the
    window moved back ``d`` days (``slot`` d = 1..history_days), from one
    aggregation over monitored rows; ``game_type`` is the smallest feed name
    among the slot's bets. A row can fall in two slots (the previous day
    overlaps the window moved back one day)."""
    slots = [f"IF(created_at >= {ts_sql(w.previous_day.start)} AND created_at < {ts_sql(w.previous_day.end)}, 0, NULL)"]
    for d in range(1, rule.history_days + 1):
        x = w.window.shift(-d * DAY)
        slots.append(f"IF(created_at >= {ts_sql(x.start)} AND created_at < {ts_sql(x.end)}, {d}, NULL)")
    tagged = rows.where(w.history.cover(w.previous_day).contains("created_at")).select(
        "game_id", "game_type", "bet_id",
        F.expr(f"explode(filter(array({', '.join(slots)}), s -> s IS NOT NULL))").alias("slot"),
    )
    return tagged.groupBy("game_id", "slot").agg(
        F.count_distinct("bet_id").cast("long").alias("bets"), F.min("game_type").alias("game_type")
    )


def game_slots(slots: DataFrame) -> DataFrame:
    """Per game, its :func:`window_bets` rows as one small array ``slots``
    (at most ``history_days + 1`` entries), so the profile and the previous
    day travel together in one join."""
    return slots.groupBy("game_id").agg(
        F.expr("collect_list(named_struct('slot', slot, 'bets', bets, 'game_type', game_type))").alias("slots")
    )


def _covered_slots() -> str:
    return "filter(slots, s -> s.slot >= 1 AND s.slot <= covered_days)"


def profile_columns(rule: InactivityRule = InactivityRule()) -> list:
    """``busy_days, days_with_bets, avg_bets`` from ``slots`` and
    ``covered_days``: the window moved back 1..covered days."""
    days = f"coalesce({_covered_slots()}, array())"
    total = f"aggregate({days}, 0L, (acc, s) -> acc + s.bets)"
    return [
        F.expr(f"size(filter({days}, s -> s.bets >= {rule.min_bets_per_history_day}))").alias("busy_days"),
        F.expr(f"size({days})").alias("days_with_bets"),
        F.expr(f"coalesce({half_even_sql(total, f'size({days})', 1)}, 0.0D)").alias("avg_bets"),
    ]


def previous_day_columns() -> list:
    """``bets_24h, game_type`` from ``slots``: the 24 h before the window."""
    prev = "filter(coalesce(slots, array()), s -> s.slot = 0)"
    return [
        F.expr(f"CAST(coalesce(try_element_at({prev}, 1).bets, 0) AS BIGINT)").alias("bets_24h"),
        F.expr(f"coalesce(try_element_at({prev}, 1).game_type, '')").alias("game_type"),
    ]


def same_hour_profile(life: DataFrame, slots: DataFrame, rule: InactivityRule = InactivityRule()) -> DataFrame:
    """Per game with bets on a covered day: ``covered_days, busy_days,
    days_with_bets, avg_bets``."""
    out = life.select("game_id", "covered_days").join(game_slots(slots), "game_id")
    out = out.select("game_id", "covered_days", *profile_columns(rule))
    return out.where("days_with_bets > 0")


def previous_day_volume(slots: DataFrame) -> DataFrame:
    """``game_id, bets_24h, game_type`` over the 24 h before the window (from
    :func:`window_bets`)."""
    return slots.where(F.col("slot") == 0).select("game_id", F.col("bets").alias("bets_24h"), "game_type")


def recent_traffic(rows: DataFrame, w: InactivityWindows) -> DataFrame:
    """``game_id, bets_1h, players_1h``: rows and players in the window.

    Rows count every version. Players are distinct ``(casino, player)`` per
    feed, summed over the feeds.
    """
    r = rows.where(w.window.contains("created_at")).select(
        "game_type",
        "game_id",
        F.coalesce("casino_id", F.lit("")).alias("casino_id"),
        F.coalesce("player_id", F.lit("")).alias("player_id"),
    )
    per_feed = r.groupBy("game_type", "game_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("casino_id", "player_id").alias("p")
    )
    return per_feed.groupBy("game_id").agg(
        F.sum("n").cast("long").alias("bets_1h"), F.sum("p").cast("long").alias("players_1h")
    )


def game_activity(life: DataFrame, slots: DataFrame, traffic: DataFrame,
                  rule: InactivityRule = InactivityRule()) -> DataFrame:
    """Every game with a bet, joined with its profile, previous day and last
    hour; misses become 0 or ''.

    ``life`` is :func:`game_lifecycle` (it carries ``covered_days``), ``slots``
    is :func:`window_bets`, ``traffic`` is :func:`recent_traffic`. Every
    branch is one row per game before the joins.
    """
    out = life.join(game_slots(slots), "game_id", "left").join(traffic, "game_id", "left")
    busy_days, _, avg_bets = profile_columns(rule)
    return out.select(
        "game_id",
        "stage",
        "bets_yday",
        "covered_days",
        busy_days,
        avg_bets,
        *previous_day_columns(),
        F.coalesce("bets_1h", F.lit(0)).cast("long").alias("bets_1h"),
        F.coalesce("players_1h", F.lit(0)).cast("long").alias("players_1h"),
    )


def inactive_games(activity: DataFrame, catalog: DataFrame, rule: InactivityRule = InactivityRule(),
                   keep: Sequence[str] = ()) -> DataFrame:
    """Silent monitored games with the bets they normally take in an hour,
    and the columns ``keep`` of ``activity``.

    Established: played yesterday, at least ``min_history_days`` covered and
    busy on every covered day; expected bets = the same-hour average. New
    release: at least 20 bets in the previous 24 h; expected = that / 24.
    """
    a = exclude_games(in_catalog(activity, catalog), rule.excluded_games)
    silent = (F.col("bets_1h") == 0) & (F.col("players_1h") == 0)
    established = (
        (F.col("stage") == "established")
        & (F.col("bets_yday") > 0)
        & (F.col("covered_days") >= rule.min_history_days)
        & (F.col("busy_days") == F.col("covered_days"))
    )
    new_release = (F.col("stage") == "new release") & (F.col("bets_24h") >= rule.min_bets_24h_new_release)
    expected = F.when(F.col("stage") == "established", F.col("avg_bets")).otherwise(
        half_even_ratio("bets_24h", "24", 1)
    )
    return a.where(silent & (established | new_release)).select(
        *keep, "game_id", "game_type", F.col("stage").alias("lifecycle"), expected.alias("expected_bets")
    )


def silent_ticks(bets: DataFrame, first_at: Column, start: Column, end: Column, tick_s: int,
                 rule: InactivityRule = InactivityRule()) -> DataFrame:
    """:func:`game_activity` of every game at every tick that sees it silent.

    ``bets`` has the distinct bets outside test casinos per ``game_id``, UTC
    minute ``m`` (counted from the epoch) and ``game_type``; ``first_at`` is
    the earliest placed row of any casino, and tick ``k`` is ``start + k *
    tick_s``, before ``end`` (all in microseconds). Silent stretches are the
    gaps between a game's minutes with bets, so only ticks inside a gap are
    looked at, and what a game took in the windows of earlier days comes from
    range frames over its minutes.
    """
    hour, day, lag = (int(d.total_seconds()) // 60 for d in (rule.window, DAY, rule.lag))
    minute = 60_000_000
    played = bets.groupBy("game_id", "m").agg(F.sum("n").alias("n"), F.min("game_type").alias("game_type"))
    by_time = Window.partitionBy("game_id").orderBy("m")
    # A game without bets on the day before or in the last 25 hours is not monitored, which ends a gap.
    gaps = played.select("game_id", (F.col("m") + hour + 1).alias("lo"),
                         F.least(F.lead("m").over(by_time), F.col("m") + 2 * day).alias("hi")).where("lo <= hi")
    first = F.greatest(F.ceil(((F.col("lo") + lag) * minute - start) / (tick_s * 1_000_000)), F.lit(0))
    last = F.ceil((F.least((F.col("hi") + lag + 1) * minute, end) - start) / (tick_s * 1_000_000)) - 1
    ticks = gaps.select("game_id", F.explode(F.when(first <= last, F.sequence(first, last))).alias("k"))
    at = start + F.col("k") * (tick_s * 1_000_000)
    ticks = ticks.select("game_id", (F.floor(at / minute) - lag).alias("m"), "k", F.floor(at / (day * minute)).alias("today"))

    rows = played.withColumns({"k": F.lit(None).cast("long"), "today": F.lit(None).cast("long")}).unionByName(
        ticks.withColumns({"n": F.lit(None).cast("long"), "game_type": F.lit(None).cast("string")}))
    slots = []
    for slot, (since, until) in enumerate([(hour + day, hour + 1), *((hour + d * day, d * day + 1) for d in range(1, rule.history_days + 1))]):
        frame = by_time.rangeBetween(-since, -until)
        slots.append(F.struct(F.lit(slot).alias("slot"), F.sum("n").over(frame).alias("bets"), F.min("game_type").over(frame).alias("game_type")))
    rows = rows.withColumn("slots", F.filter(F.array(*slots), lambda s: s["bets"] > 0)).where("k IS NOT NULL")

    days = played.select("game_id", F.floor(F.col("m") / day).alias("d")).distinct()
    begun = days.groupBy("game_id").agg(F.min("d").alias("first_day"))
    yesterday = days.select("game_id", (F.col("d") + 1).alias("today"), F.lit(1).alias("bets_yday"))
    whole_days = F.floor(((F.col("m") - hour) * minute - first_at) / (day * minute))
    out = rows.join(begun, "game_id").join(yesterday, ["game_id", "today"], "left").withColumn(
        "covered_days", F.least(F.lit(rule.history_days), whole_days).cast("int"))
    busy_days, _, avg_bets = profile_columns(rule)
    return out.select(
        "k", "game_id", F.when(F.col("first_day") >= F.col("today") - rule.new_release_days, "new release").otherwise("established").alias("stage"),
        F.coalesce("bets_yday", F.lit(0)).alias("bets_yday"), "covered_days", busy_days, avg_bets, *previous_day_columns(),
        F.lit(0).alias("bets_1h"), F.lit(0).alias("players_1h"),
    )
