"""Payout rule: gates, top-winner removal, truncation and settlement filters."""

from __future__ import annotations

from pyspark.sql import functions as F

from betwatch.config import RtpRule
from builders import  ts

AS_OF = ts("2024-01-29T12:02:00")

# Per game: player count, actions per player, stake per player, and each
# player's win (a list, or one value for all). Made-up figures on the gates.
GAMES = {
    "broad": (50, 100, 200, [240] * 50),
    "jackpot": (50, 100, 200, [188] * 49 + [10200]),
    "edge": (50, 100, 200, [230] * 48 + [260, 300]),
    "truncated": (50, 100, 200, [230] * 48 + ["260.005", 300]),
    "just_over": (50, 100, 200, [230] * 48 + ["260.01", 300]),
    "thin": (49, 200, 300, [400] * 49),
}


def _slot_rows(spark):
    from decimal import Decimal

    frames = []
    for game, (players, actions, stake, wins) in GAMES.items():
        win_map = F.create_map(*[x for i, w in enumerate(wins) for x in (F.lit(i), F.lit(Decimal(str(w))))])
        df = spark.range(players * actions).select(
            (F.col("id") / actions).cast("int").alias("p"), (F.col("id") % actions).alias("a"), "id"
        )
        created = F.timestamp_micros(F.lit(int(ts("2024-01-29T08:00:00").timestamp() * 1e6)) + F.col("id") * 1_000_000)
        frames.append(df.select(
            F.concat(F.lit(game + "-"), F.col("id").cast("string")).alias("bet_id"),
            F.lit(1).cast("long").alias("version"),
            created.alias("created_at"),
            created.alias("synced_at"),
            F.lit(game).alias("game_id"),
            F.lit("wl_1").alias("casino_id"),
            F.concat(F.lit("p"), F.col("p").cast("string")).alias("player_id"),
            F.lit("DE").alias("country"),
            F.lit("EUR").alias("currency"),
            F.lit(stake / actions).cast("decimal(18,4)").alias("bet_size"),
            F.lit(stake / actions).cast("decimal(18,4)").alias("bet_eur"),
            F.when(F.col("a") == 0, win_map[F.col("p")]).otherwise(F.lit(0)).cast("decimal(18,4)").alias("win_eur"),
            F.lit("COMPLETED").alias("status"),
            F.lit(None).cast("string").alias("free_spins"),
        ))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def test_rule_defaults_are_the_production_tiers():
    assert [(t.window, t.threshold_pct) for t in RtpRule().tiers] == [("4h", 115.0), ("12h", 108.0), ("24h", 105.0)]
