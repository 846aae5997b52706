"""Small hand-built inputs for the tests.

All rows here are made up for the tests: games, casinos, players and money
are invented to sit on or next to the rules' boundaries.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from betwatch.sources.tables import (
    ALERT_RULE_SCHEMA,
    BET_COLUMNS,
    BET_SCHEMA,
    CASINO_SCHEMA,
    CURRENCY_SCHEMA,
    GAME_NAME_SCHEMA,
    GAME_SCHEMA,
    RULE_EVAL_SCHEMA,
    RULE_ROW_SCHEMA,
)

UTC = timezone.utc


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.0001"))


def bet(bet_id: str, created: datetime | str, game: str, casino: str | None = "wl_1", player: str | None = "p1",
        version: int = 1, synced: datetime | None = None, bet_size=1, bet_eur="same", win_eur=0,
        status: str = "COMPLETED", free_spins: str | None = None, country: str | None = "DE",
        currency: str | None = "EUR") -> tuple:
    created = ts(created) if isinstance(created, str) else created
    synced = synced or created + timedelta(seconds=10)
    eur = bet_size if bet_eur == "same" else bet_eur
    return (bet_id, version, created, synced, game, casino, player, country, currency, money(bet_size), money(eur),
            money(win_eur), status, free_spins)


def bets_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, BET_SCHEMA)


def spread(spark: SparkSession, game: str, n: int, start: datetime, end: datetime, casino: str = "wl_1",
           prefix: str | None = None, bet_size: float = 1.0) -> DataFrame:
    """``n`` one-version slot rows of ``game`` spread evenly over ``[start, end)``."""
    span_us = int((end - start).total_seconds() * 1_000_000)
    start_us = int(start.timestamp() * 1_000_000)
    step = span_us // max(n, 1)
    pid = prefix or game
    created = F.timestamp_micros(F.lit(start_us) + F.col("id") * step)
    return spark.range(n).select(
        F.concat(F.lit(f"{pid}-"), F.col("id").cast("string")).alias("bet_id"),
        F.lit(1).cast("long").alias("version"),
        created.alias("created_at"),
        (created + F.expr("INTERVAL 10 SECONDS")).alias("synced_at"),
        F.lit(game).alias("game_id"),
        F.lit(casino).alias("casino_id"),
        F.concat(F.lit("p"), (F.col("id") % 97).cast("string")).alias("player_id"),
        F.lit("DE").alias("country"),
        F.lit("EUR").alias("currency"),
        F.lit(bet_size).cast("decimal(18,4)").alias("bet_size"),
        F.lit(bet_size).cast("decimal(18,4)").alias("bet_eur"),
        F.lit(0).cast("decimal(18,4)").alias("win_eur"),
        F.lit("COMPLETED").alias("status"),
        F.lit(None).cast("string").alias("free_spins"),
    ).select(*BET_COLUMNS)


def empty_bets(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], BET_SCHEMA)


def casinos_df(spark: SparkSession, rows: list[tuple] | None = None) -> DataFrame:
    """``(casino_id, is_test, version, is_deleted)`` rows; default: wl_1 live, wl_test a test casino."""
    rows = rows if rows is not None else [("wl_1", False, 1, False), ("wl_2", False, 1, False), ("wl_test", True, 1, False)]
    stamp = ts("2024-01-01T00:00:00")
    return spark.createDataFrame([(c, t, v, d, stamp) for c, t, v, d in rows], CASINO_SCHEMA)


def currencies_df(spark: SparkSession, rows: list[tuple] | None = None) -> DataFrame:
    rows = rows if rows is not None else [("EUR", False, 1, False), ("FUN", True, 1, False)]
    stamp = ts("2024-01-01T00:00:00")
    return spark.createDataFrame([(s, f, v, d, stamp) for s, f, v, d in rows], CURRENCY_SCHEMA)


def games_df(spark: SparkSession, ids: list[str], deleted: list[str] = ()) -> DataFrame:
    stamp = ts("2024-01-01T00:00:00")
    rows = [(g, 1, False, stamp) for g in ids] + [(g, 2, True, stamp) for g in deleted]
    return spark.createDataFrame(rows, GAME_SCHEMA)


def names_df(spark: SparkSession, rows: list[tuple] = ()) -> DataFrame:
    return spark.createDataFrame(list(rows), GAME_NAME_SCHEMA)


def rules_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    out = []
    for r in rows:
        out.append((r["rule_name"], r.get("interval_s", 300), r.get("pending_s", 0), r.get("threshold", 0.0),
                    r.get("labels", {"team": "bi"}), r.get("summary", "S {{ $labels.game_id }}"),
                    r.get("description", "D {{ humanize $values.B.Value }}"), r.get("receiver", "room"),
                    "OK", "Error"))
    return spark.createDataFrame(out, ALERT_RULE_SCHEMA)


def evals_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """``(rule_name, eval_ts, failed)`` rows."""
    return spark.createDataFrame([(r, t, f, None, 10) for r, t, f in rows], RULE_EVAL_SCHEMA)


def results_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """``(rule_name, eval_ts, row_no, labels, value)`` rows."""
    return spark.createDataFrame(rows, RULE_ROW_SCHEMA)


def write_tables(folder: str, **tables: DataFrame) -> str:
    """Write each DataFrame as ``<folder>/<name>.parquet``."""
    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
