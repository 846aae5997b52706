"""Missing-dimension checks: rows with an empty or unknown key.

Six checks flag a row whose casino, country, game, currency, player or EUR
conversion is missing or invalid. They share one scan: every check is a
boolean column, the rate is one conditional count per check in a single
aggregate, and the result is unpivoted to one row per feed and field.

Values compare exactly: ``' wl_1001'`` and ``'eur'`` are unknown keys, and a
country must be exactly two capitals, so ``'DE\\n'`` fails too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from betwatch.config import (
    FIELD_CASINO,
    FIELD_COUNTRY,
    FIELD_CURRENCY,
    FIELD_EUR,
    FIELD_GAME,
    FIELD_PLAYER,
    QualityRule,
)
from betwatch.functions.expr import half_even_ratio, half_even_sql
from betwatch.sources.dimensions import (
    current_casinos,
    current_currencies,
    current_games,
    deleted_keys,
    test_casino_ids,
)

# Flag column of each check, in report order.
CHECK_FLAGS = {
    FIELD_CASINO: "bad_casino",
    FIELD_COUNTRY: "bad_country",
    FIELD_GAME: "bad_game",
    FIELD_CURRENCY: "bad_currency",
    FIELD_PLAYER: "bad_player",
    FIELD_EUR: "bad_eur",
}
ALL_FIELDS = tuple(CHECK_FLAGS)

# A valid country: exactly two upper-case letters A-Z, nothing around them.
COUNTRY_PATTERN = r"\A[A-Z]{2}\z"


def _known(df: DataFrame, col: str, keys: DataFrame, key: str, flag: str) -> DataFrame:
    marker = keys.select(F.col(key).alias(f"_{flag}_key"), F.lit(True).alias(f"_{flag}_hit"))
    joined = df.join(marker, F.col(col) == F.col(f"_{flag}_key"), "left")
    bad = F.col(col).isNull() | (F.col(col) == "") | F.col(f"_{flag}_hit").isNull()
    return joined.withColumn(flag, bad).drop(f"_{flag}_key", f"_{flag}_hit")


def quality_flags(rows: DataFrame, casinos: DataFrame | None = None, currencies: DataFrame | None = None,
                  games: DataFrame | None = None, fields: Sequence[str] = ALL_FIELDS) -> DataFrame:
    """Add a boolean ``bad_*`` column for every requested check.

    Row count is unchanged: the dimension lookups are left joins against
    one row per current key.
    """
    out = rows
    for field in fields:
        flag = CHECK_FLAGS[field]
        if field == FIELD_CASINO:
            out = _known(out, "casino_id", current_casinos(casinos), "casino_id", flag)
        elif field == FIELD_GAME:
            out = _known(out, "game_id", current_games(games), "game_id", flag)
        elif field == FIELD_CURRENCY:
            out = _known(out, "currency", current_currencies(currencies), "symbol", flag)
        elif field == FIELD_COUNTRY:
            out = out.withColumn(flag, ~F.coalesce(F.col("country").rlike(COUNTRY_PATTERN), F.lit(False)))
        elif field == FIELD_PLAYER:
            out = out.withColumn(flag, F.col("player_id").isNull() | (F.col("player_id") == ""))
        elif field == FIELD_EUR:
            out = out.withColumn(
                flag, (F.col("bet_size") > 0) & (F.col("bet_eur").isNull() | (F.col("bet_eur") == 0))
            )
    return out


def with_test_flag(rows: DataFrame, casinos: DataFrame) -> DataFrame:
    """Add ``is_test``: the casino is currently a test casino."""
    t = test_casino_ids(casinos).select(F.col("casino_id").alias("_tid"), F.lit(True).alias("_t"))
    return rows.join(t, F.col("casino_id") == F.col("_tid"), "left").withColumn(
        "is_test", F.coalesce(F.col("_t"), F.lit(False))
    ).drop("_tid", "_t")


def missing_pct_sql(hits: str, rows: str, rule: QualityRule = QualityRule()) -> str:
    """SQL text: 0 without hits, else ``max(round_half_even(100 * hits / rows, 4), floor)``."""
    pct = half_even_sql(f"({hits}) * 100", rows, 4)
    return f"CASE WHEN ({hits}) = 0 THEN 0.0D ELSE greatest({pct}, {rule.floor_pct}D) END"


def missing_pct(hits: Column | str, rows: Column | str, rule: QualityRule = QualityRule()) -> Column:
    """0 without hits, else ``max(round_half_even(100 * hits / rows, 4), floor)``."""
    if isinstance(hits, str) and isinstance(rows, str):
        return F.expr(missing_pct_sql(hits, rows, rule))
    pct = half_even_ratio(hits * 100, rows, 4)
    return F.when(hits == 0, F.lit(0.0)).otherwise(F.greatest(pct, F.lit(rule.floor_pct)))


def rate_aggregates(fields: Sequence[str] = ALL_FIELDS) -> list[Column]:
    """Row count and one conditional count per check, for a single ``agg``."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(CHECK_FLAGS[f])).alias(f"_h{i}") for i, f in enumerate(fields)]
    return aggs


def rate_rows(fields: Sequence[str] = ALL_FIELDS, rule: QualityRule = QualityRule()) -> Column:
    """Generator unpivoting :func:`rate_aggregates` to ``field, null_pct`` rows."""
    structs = ", ".join(
        f"named_struct('field', '{f}', 'null_pct', {missing_pct_sql(f'_h{i}', '_rows', rule)})"
        for i, f in enumerate(fields)
    )
    return F.expr(f"inline(array({structs}))")


def missing_rates(flagged: DataFrame, keys: Sequence[str], fields: Sequence[str] = ALL_FIELDS,
                  rule: QualityRule = QualityRule()) -> DataFrame:
    """One row per group of ``keys`` and field: ``field, null_pct``.

    A group with no rows produces nothing, a clean group produces 0.
    """
    keys = list(keys)
    g = flagged.groupBy(*keys).agg(*rate_aggregates(fields))
    return g.select(*keys, rate_rows(fields, rule))


def unknown_keys(rows: DataFrame, casinos: DataFrame, currencies: DataFrame, games: DataFrame) -> DataFrame:
    """Values of casino, game and currency that are '' or not current keys.

    One scan: each row yields the (dimension, value) pairs it fails, which
    are then counted with first and last creation times. ``known`` tells a
    deleted key from one never seen in the dimension.
    """
    flagged = quality_flags(rows, casinos, currencies, games, (FIELD_CASINO, FIELD_GAME, FIELD_CURRENCY))
    pairs = F.filter(
        F.array(
            F.struct(F.lit("casino").alias("dimension"), F.coalesce("casino_id", F.lit("")).alias("value"),
                     F.col("bad_casino").alias("bad")),
            F.struct(F.lit("game").alias("dimension"), F.coalesce("game_id", F.lit("")).alias("value"),
                     F.col("bad_game").alias("bad")),
            F.struct(F.lit("currency").alias("dimension"), F.coalesce("currency", F.lit("")).alias("value"),
                     F.col("bad_currency").alias("bad")),
        ),
        lambda s: s["bad"],
    )
    exploded = flagged.select("feed_type", "created_at", F.inline(pairs))
    g = exploded.groupBy("dimension", "feed_type", "value").agg(
        F.count(F.lit(1)).alias("rows"), F.min("created_at").alias("first_seen"), F.max("created_at").alias("last_seen")
    )
    gone = (
        deleted_keys(casinos, "casino_id").select(F.lit("casino").alias("_d"), F.col("casino_id").alias("_v"))
        .unionByName(deleted_keys(games, "game_id").select(F.lit("game").alias("_d"), F.col("game_id").alias("_v")))
        .unionByName(deleted_keys(currencies, "symbol").select(F.lit("currency").alias("_d"), F.col("symbol").alias("_v")))
        .withColumn("_gone", F.lit(True))
    )
    out = g.join(gone, (F.col("dimension") == F.col("_d")) & (F.col("value") == F.col("_v")), "left")
    known = F.when(F.col("_gone") & (F.col("value") != ""), F.lit("deleted")).otherwise(F.lit("never"))
    return out.select("dimension", "feed_type", "value", "rows", "first_seen", "last_seen", known.alias("known"))
