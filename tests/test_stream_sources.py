"""Streams read a table alike whether it is one file or a folder of files."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile
from datetime import timedelta

import pytest

from betwatch.plans import streams
from builders import (bet, bets_df, casinos_df, currencies_df, evals_df, games_df, names_df, results_df, rules_df,
                      spread, ts)

T0 = ts("2024-01-28T00:00:00")


@pytest.fixture(scope="module")
def folders(spark):
    """The same tables as files and as folders of two files."""
    home = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up feeds: a game that falls silent after 26 hours, but for one late bet.
    slots = spread(spark, "dipper", 5200, T0, T0 + timedelta(hours=26)).unionByName(
        bets_df(spark, [bet("last", T0 + timedelta(hours=28), "dipper")]))
    tables = {
        "slot_actions": slots, "live_bets": bets_df(spark, [bet(f"l{i}", T0 + timedelta(hours=i), "table") for i in range(29)]),
        "casinos": casinos_df(spark), "currencies": currencies_df(spark), "games": games_df(spark, ["dipper", "table"]),
        "game_names": names_df(spark, [("dipper", "Dipper")]), "alert_rules": rules_df(spark, [{"rule_name": "r"}]),
        "rule_evals": evals_df(spark, [("r", T0 + timedelta(minutes=5 * k), False) for k in range(4)]),
        "rule_rows": results_df(spark, [("r", T0 + timedelta(minutes=5 * k), 0, {"game_id": "dipper"}, 1.0) for k in (1, 2)]),
    }
    os.makedirs(f"{home}/files")
    for name, df in tables.items():
        df.repartition(2).write.parquet(f"{home}/folders/{name}.parquet")
        df.coalesce(1).write.parquet(f"{home}/single/{name}")
        shutil.copy(*glob.glob(f"{home}/single/{name}/part-*"), f"{home}/files/{name}.parquet")
    return f"{home}/files", f"{home}/folders"


@pytest.mark.parametrize("job", [
    streams.stream_rollup_upkeep,
    streams.stream_alert_states,
    streams.stream_bet_state_merge,
    streams.stream_daily_rollup,
    streams.stream_ingest_bet_feed,
    streams.stream_minute_rollup,
    streams.stream_missing_rate,
    streams.stream_player_buckets,
    streams.stream_volume_drop,
])
def test_a_table_stored_as_a_folder_is_read_whole(spark, folders, job):
    as_of = {"as_of": T0 + timedelta(days=2)} if job is streams.stream_rollup_upkeep else {}
    files, parts = [sorted(map(str, job(spark, folder, **as_of).collect())) for folder in folders]
    assert parts == files and parts
