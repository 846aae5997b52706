"""Replay of the whole monitoring over a period, before a rule or limit changes.

Every rule is evaluated at its own interval. The feeds are reduced once to a
minute rollup, players' quarter hours and the checks of each minute, which are
stored; all ticks of a rule are then worked out together from these tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from betwatch.config import NULL_RULE_FIELDS, InactivityRule, QualityRule, RtpRule, VolumeRule
from betwatch.functions.expr import as_utc, half_even_ratio, minute_of, number_label
from betwatch.operators import backtest as B
from betwatch.operators.feed import bet_feed, exclude_test_casinos, with_game_name
from betwatch.operators.inactivity import inactive_games, silent_ticks
from betwatch.operators.quality import missing_rates, quality_flags
from betwatch.operators.rollups import minute_rollup, rollup_bet_rows
from betwatch.operators.rtp import settled_bets
from betwatch.operators.volume import monitored_breaches
from betwatch.plans.alerting import Evaluation, evaluate_alerts
from betwatch.plans.history import distinct_quarter_counts, payout_tick_scores, volume_tick_scores
from betwatch.plans.rollups import write_rollup
from betwatch.sources.dimensions import current_games
from betwatch.sources.storage import job_dir
from betwatch.sources.tables import PEAK_FEEDS, Tables

TICK_S = 300


class Replay:
    """The stored tables of one replay, and each rule's results at all ticks from ``start`` to before ``end``."""

    def __init__(self, t: Tables, home: str, start: datetime | str | None, end: datetime | str | None,
                 excluded_games: Sequence[str]):
        self.t, self.home, self.excluded = t, home, tuple(excluded_games)
        feed = bet_feed(t.slot_actions, t.live_bets)
        write_rollup(minute_rollup(feed), f"{home}/minute_rollup")
        self.rollup = t.spark.read.parquet(f"{home}/minute_rollup")
        self.quarters = self._stored(B.player_buckets(settled_bets(feed, t.casinos, t.currencies), B.QUARTER_S), "player_quarters")
        tagged = exclude_test_casinos(bet_feed(t.slot_actions, t.live_bets, tag="feed_type"), t.casinos)
        flagged = quality_flags(tagged.withColumn("minute", minute_of("created_at")), t.casinos, t.currencies, t.games)
        self.checks = self._stored(missing_rates(flagged, ["minute", "feed_type"]), "minute_checks")

        span = B.span_bounds(feed).select(F.unix_micros("lo").alias("lo"), F.unix_micros("hi").alias("hi")).first()
        tick = TICK_S * 1_000_000
        self.start = (span["lo"] or 0) // tick * tick if start is None else self._micros(start)
        self.end = (span["hi"] or 0) if end is None else self._micros(end)

    @staticmethod
    def _micros(time: datetime | str) -> int:
        time = as_utc(time)
        return int(time.timestamp()) * 1_000_000 + time.microsecond

    def _stored(self, rows: DataFrame, name: str) -> DataFrame:
        rows.write.mode("overwrite").parquet(f"{self.home}/{name}")
        return self.t.spark.read.parquet(f"{self.home}/{name}")

    def _bounds(self) -> tuple[Column, Column]:
        return F.lit(self.start), F.lit(self.end)

    def volume(self, tick_s: int) -> DataFrame:
        rule = VolumeRule(excluded_games=self.excluded)
        counts = distinct_quarter_counts(exclude_test_casinos(rollup_bet_rows(self.rollup), self.t.casinos))
        hits = monitored_breaches(volume_tick_scores(counts, *self._bounds(), rule, tick_s), rule)
        return with_game_name(hits, self.t.game_names).select(
            "k", "game_id", "game_name", "game_type", number_label(F.col("threshold")).alias("threshold_pct"),
            F.col("pct_of_baseline").alias("value"))

    def payout(self, tick_s: int) -> DataFrame:
        scored = payout_tick_scores(self.quarters, *self._bounds(), RtpRule(), tick_s)
        hits = scored.where(F.col("ex_units") > F.col("threshold") * 10000)
        return with_game_name(hits, self.t.game_names).select(
            "k", "game_id", "game_name", "game_type", "window", number_label(F.col("threshold")).alias("threshold_pct"),
            half_even_ratio("raw_units", "10000", 2).alias("value"))

    def inactivity(self, tick_s: int) -> DataFrame:
        rule = InactivityRule(excluded_games=self.excluded)
        bets = exclude_test_casinos(rollup_bet_rows(self.rollup), self.t.casinos)
        minute = F.floor(F.unix_micros("created_at") / 60_000_000).alias("m")
        counts = bets.groupBy("game_id", "game_type", minute).agg(F.count_distinct("bet_id").alias("n"))
        first_at = self.rollup.agg(F.unix_micros(F.min("first_at"))).scalar()
        silent = silent_ticks(counts, first_at, *self._bounds(), tick_s, rule)
        hits = inactive_games(silent, current_games(self.t.games), rule, keep=["k"])
        return with_game_name(hits, self.t.game_names).select(
            "k", "game_id", "game_name", "game_type", "lifecycle", F.col("expected_bets").alias("value"))

    def missing(self, field: str, tick_s: int) -> DataFrame:
        lag = int((QualityRule().window + QualityRule().lag).total_seconds()) * 1_000_000
        rates = self.checks.where(F.col("field") == field)
        ticks = B.at_ticks(rates, F.unix_micros("minute") + lag, *self._bounds(), tick_s, 60)
        return ticks.select("k", "feed_type", "field", F.col("null_pct").alias("value"))

    def results(self, rule_name: str, tick_s: int) -> DataFrame | None:
        """Result rows of a rule at all its ticks, numbered in its detector's order; None for an unknown rule."""
        if rule_name in NULL_RULE_FIELDS:
            found = self.missing(NULL_RULE_FIELDS[rule_name], tick_s)
        elif rule_name in (rules := {"bet_volume_drop": self.volume, "game_rtp_spike": self.payout, "inactive_game": self.inactivity}):
            found = rules[rule_name](tick_s)
        else:
            return None
        names = [c for c in found.columns if c not in ("k", "value")]
        worst = F.col("value") if rule_name == "bet_volume_drop" else F.desc("value")
        ties = [c for c in ("game_type", "game_id", "window", "feed_type") if c in names]
        return found.select(
            F.lit(rule_name).alias("rule_name"),
            F.timestamp_micros(F.lit(self.start) + F.col("k") * (tick_s * 1_000_000)).alias("eval_ts"),
            (F.row_number().over(Window.partitionBy("k").orderBy(worst, *ties)) - 1).alias("row_no"),
            F.create_map(*[x for c in names for x in (F.lit(c), F.col(c))]).alias("labels"),
            "value",
        )

    def evaluations(self, rule_name: str, tick_s: int) -> DataFrame:
        """One successful evaluation for each tick of a rule."""
        ticks = self.t.spark.range(max(0, -((self.start - self.end) // (tick_s * 1_000_000))))
        return ticks.select(
            F.lit(rule_name).alias("rule_name"),
            F.timestamp_micros(F.lit(self.start) + F.col("id") * (tick_s * 1_000_000)).alias("eval_ts"),
            F.lit(False).alias("failed"), F.lit(None).cast("string").alias("error"), F.lit(0).alias("duration_ms"),
        )


def monitoring_replay(spark: SparkSession, data_dir: str, start: datetime | str | None = None,
                      end: datetime | str | None = None, excluded_games: Sequence[str] = (),
                      feeds: dict[str, str] = PEAK_FEEDS) -> DataFrame:
    """State changes and messages of all alerts over a period, had every rule
    of ``alert_rules`` been evaluated at its own interval.

    Result rows, evaluations, states, annotations and notification digest are
    written below the shared folder; nothing is sent. All rows count at every
    tick, however late they arrived. ``feeds`` names the stored feeds, by
    default those of the recorded busy period.
    """
    t = Tables(spark, data_dir, **feeds)
    home = job_dir(spark, "monitoring_replay", data_dir, start, end, sorted(excluded_games), feeds)
    replay = Replay(t, home, start, end, excluded_games)
    rows, evals = t.rule_rows.limit(0), t.rule_evals.limit(0)
    for rule in t.alert_rules.select("rule_name", "interval_s").where("interval_s >= 1").collect():
        if (found := replay.results(*rule)) is not None:
            rows, evals = rows.unionByName(found), evals.unionByName(replay.evaluations(*rule))
    rows, evals = replay._stored(rows, "rule_rows"), replay._stored(evals, "rule_evals")
    return evaluate_alerts(Evaluation(t, rows, evals), home)
