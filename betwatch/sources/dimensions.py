"""Current state of the change-data-capture dimensions.

Dimension tables hold one row per version of a key. The current state of a
key is its highest version; when one version holds both a deleted and a live
row the deleted one wins, and a key whose current row is deleted is gone.

The snapshot is an aggregation (``max`` of a struct led by the version), so
Spark runs it as a partial plus final aggregate rather than a window sort.
Dimensions are small and of fixed size; joins against them are left to
Spark's size-based planning, which broadcasts them while their estimated size
is under ``spark.sql.autoBroadcastJoinThreshold`` and falls back to a shuffle
join beyond it.
"""

from __future__ import annotations

import weakref
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_rows(
    df: DataFrame,
    keys: Sequence[str],
    version: str = "version",
    deleted: str | None = "is_deleted",
    keep_deleted: bool = False,
) -> DataFrame:
    """Newest version of every key, tombstones dropped unless ``keep_deleted``.

    A deleted row wins a tie with a live row of the same version.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys and c not in (version, deleted)]
    fields = [version] + ([f"coalesce({deleted}, false) AS {deleted}"] if deleted else []) + payload
    latest = df.groupBy(*keys).agg(F.expr(f"max(struct({', '.join(fields)}))").alias("_cur"))
    out = latest.select(*keys, "_cur.*")
    if deleted is not None and not keep_deleted:
        out = out.where(f"NOT {deleted}")
    return out


_CACHE: "weakref.WeakKeyDictionary[DataFrame, dict]" = weakref.WeakKeyDictionary()


def _memo(df: DataFrame, name: str, build) -> DataFrame:
    """Build a derived dimension once per input DataFrame object, so a job
    that looks a dimension up several times plans (and reuses) one subtree."""
    per = _CACHE.setdefault(df, {})
    if name not in per:
        per[name] = build()
    return per[name]


def current_casinos(casinos: DataFrame) -> DataFrame:
    """``casino_id, is_test, version`` of every live casino."""
    return _memo(casinos, "current", lambda: latest_rows(
        casinos.select("casino_id", "is_test", "version", "is_deleted"), ["casino_id"]))


def test_casino_ids(casinos: DataFrame) -> DataFrame:
    """``casino_id`` of every live casino that is currently a test casino."""
    return _memo(casinos, "test", lambda: current_casinos(casinos).where("is_test").select("casino_id"))


def current_currencies(currencies: DataFrame) -> DataFrame:
    """``symbol, is_fun, version`` of every live currency."""
    return _memo(currencies, "current", lambda: latest_rows(
        currencies.select("symbol", "is_fun", "version", "is_deleted"), ["symbol"]))


def fun_currency_symbols(currencies: DataFrame) -> DataFrame:
    """``symbol`` of every live play-money currency."""
    return _memo(currencies, "fun", lambda: current_currencies(currencies).where("is_fun").select("symbol"))


def current_games(games: DataFrame) -> DataFrame:
    """``game_id, version`` of every game currently in the catalog."""
    return _memo(games, "current", lambda: latest_rows(games.select("game_id", "version", "is_deleted"), ["game_id"]))


def deleted_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys whose current row is a tombstone."""
    latest = latest_rows(df.select(key, "version", "is_deleted"), [key], keep_deleted=True)
    return latest.where(F.col("is_deleted")).select(key)
