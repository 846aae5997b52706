"""Declared schemas and readers of the monitoring tables.

Every table is read with its declared schema, so a file with a drifted or
missing column fails fast (or reads as NULL) instead of silently changing
types. Tables live in one folder as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
MONEY_SUM = T.DecimalType(28, 4)

# One row per version of a bet; both feeds share it.
BET_SCHEMA = T.StructType(
    [
        T.StructField("bet_id", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("synced_at", T.TimestampType()),
        T.StructField("game_id", T.StringType()),
        T.StructField("casino_id", T.StringType()),
        T.StructField("player_id", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("bet_size", MONEY),
        T.StructField("bet_eur", MONEY),
        T.StructField("win_eur", MONEY),
        T.StructField("status", T.StringType()),
        T.StructField("free_spins", T.StringType()),
    ]
)
BET_COLUMNS = [f.name for f in BET_SCHEMA.fields]

CASINO_SCHEMA = T.StructType(
    [
        T.StructField("casino_id", T.StringType()),
        T.StructField("is_test", T.BooleanType()),
        T.StructField("version", T.LongType()),
        T.StructField("is_deleted", T.BooleanType()),
        T.StructField("synced_at", T.TimestampType()),
    ]
)

CURRENCY_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("is_fun", T.BooleanType()),
        T.StructField("version", T.LongType()),
        T.StructField("is_deleted", T.BooleanType()),
        T.StructField("synced_at", T.TimestampType()),
    ]
)

GAME_SCHEMA = T.StructType(
    [
        T.StructField("game_id", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("is_deleted", T.BooleanType()),
        T.StructField("synced_at", T.TimestampType()),
    ]
)

GAME_NAME_SCHEMA = T.StructType(
    [T.StructField("game_id", T.StringType()), T.StructField("name", T.StringType())]
)

LABELS = T.MapType(T.StringType(), T.StringType())

ALERT_RULE_SCHEMA = T.StructType(
    [
        T.StructField("rule_name", T.StringType()),
        T.StructField("interval_s", T.IntegerType()),
        T.StructField("pending_s", T.IntegerType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("labels", LABELS),
        T.StructField("summary", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("receiver", T.StringType()),
        T.StructField("no_data_state", T.StringType()),
        T.StructField("error_state", T.StringType()),
    ]
)

RULE_EVAL_SCHEMA = T.StructType(
    [
        T.StructField("rule_name", T.StringType()),
        T.StructField("eval_ts", T.TimestampType()),
        T.StructField("failed", T.BooleanType()),
        T.StructField("error", T.StringType()),
        T.StructField("duration_ms", T.IntegerType()),
    ]
)

RULE_ROW_SCHEMA = T.StructType(
    [
        T.StructField("rule_name", T.StringType()),
        T.StructField("eval_ts", T.TimestampType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("labels", LABELS),
        T.StructField("value", T.DoubleType()),
    ]
)

SCHEMAS = {
    "slot_actions": BET_SCHEMA,
    "live_bets": BET_SCHEMA,
    "casinos": CASINO_SCHEMA,
    "currencies": CURRENCY_SCHEMA,
    "games": GAME_SCHEMA,
    "game_names": GAME_NAME_SCHEMA,
    "alert_rules": ALERT_RULE_SCHEMA,
    "rule_evals": RULE_EVAL_SCHEMA,
    "rule_rows": RULE_ROW_SCHEMA,
}


#: The feeds of the recorded busy period, on which alert limits are tried out.
PEAK_FEEDS = {"slot_actions": "peak_slot_actions", "live_bets": "peak_live_bets"}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


class Tables:
    """The tables of one folder, read lazily with their declared schemas.

    ``stored`` names the files of tables that are not stored under their own
    name, such as ``slot_actions="peak_slot_actions"``.
    """

    def __init__(self, spark: SparkSession, data_dir: str, **stored: str):
        self.stored = stored
        self.spark = spark
        self.data_dir = data_dir
        self._read: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            if name not in self._read:
                self._read[name] = self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
            return self._read[name]
        raise AttributeError(name)

    def path(self, name: str) -> str:
        return table_path(self.data_dir, self.stored.get(name, name))
