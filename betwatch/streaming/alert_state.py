"""Alert states maintained incrementally from streams of results and ticks.

Each micro-batch appends its result rows and evaluation ticks to a log. For
every rule that it touches, it goes back to the earliest tick that got a row
and evaluates the rule from there on. It starts from the states at the tick
before, which the output holds for every tick. Results that come in order cost
their own ticks only, and late ones lead to the same states as if they had come
in time.

The output is written by micro-batch, and ``rewinds`` notes from which tick on
a batch replaces what earlier ones wrote. That note is written last: until then
readers see the states before the batch, and a batch that runs again replaces
its own rows instead of advancing any instance twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from betwatch.functions.expr import utc_date
from betwatch.operators import alerts as A
from betwatch.sources.tables import LABELS

LOG = ("rule_name string, eval_ts timestamp, row_no int, labels map<string,string>, value double, failed boolean, "
       "kind string, day date, batch long")
STATES = ("rule_name string, instance string, labels map<string,string>, eval_ts timestamp, state string, "
          "prev_state string, value double, last_value double, b boolean, run_start timestamp, firing boolean, "
          "day date, batch long")
REWINDS = "rule_name string, from_ts timestamp, batch long"


def evaluation_stream(rule_rows: DataFrame, rule_evals: DataFrame) -> DataFrame:
    """Result rows and evaluation ticks as one stream, tagged by ``kind``."""
    rows = rule_rows.select(
        F.lit("row").alias("kind"), "rule_name", "eval_ts", "row_no", "labels", "value",
        F.lit(None).cast("boolean").alias("failed"),
    )
    ticks = rule_evals.select(
        F.lit("tick").alias("kind"), "rule_name", "eval_ts", F.lit(None).cast("int").alias("row_no"),
        F.lit(None).cast(LABELS).alias("labels"), F.lit(None).cast("double").alias("value"), "failed",
    )
    return rows.unionByName(ticks)


def _write(df: DataFrame, path: str, batch_id: int, partition: list[str]) -> None:
    (
        df.withColumn("batch", F.lit(int(batch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition, "batch")
        .parquet(path)
    )


def _current(spark: SparkSession, home: str, before: int | None = None) -> DataFrame:
    """State rows that no later micro-batch replaced, as of batch ``before``."""
    states = spark.read.schema(STATES).parquet(f"{home}/out")
    rewinds = spark.read.schema(REWINDS).parquet(f"{home}/rewinds")
    if before is not None:
        states, rewinds = states.where(F.col("batch") < before), rewinds.where(F.col("batch") < before)
    later = Window.partitionBy("rule_name").orderBy("batch").rowsBetween(1, Window.unboundedFollowing)
    valid = rewinds.select("rule_name", "batch", F.min("from_ts").over(later).alias("until_ts"))
    rows = states.join(valid, ["rule_name", "batch"])
    return rows.where(F.col("until_ts").isNull() | (F.col("eval_ts") < F.col("until_ts"))).drop("until_ts")


def _seeds(spark: SparkSession, home: str, ticks: DataFrame, touched: DataFrame, batch_id: int) -> DataFrame:
    """State of every instance at the last tick before its rule was touched."""
    if batch_id == 0:
        return spark.createDataFrame([], STATES)
    last = ticks.join(touched, "rule_name").where(F.col("eval_ts") < F.col("from_ts"))
    last = last.groupBy("rule_name").agg(F.max("eval_ts").alias("eval_ts")).withColumn("day", utc_date("eval_ts"))
    return _current(spark, home, batch_id).join(last, ["rule_name", "eval_ts", "day"], "left_semi")


def advance(spark: SparkSession, home: str, alert_rules: DataFrame, batch: DataFrame, batch_id: int) -> None:
    """Process one micro-batch of results and ticks."""
    _write(batch.withColumn("day", utc_date("eval_ts")), f"{home}/log", batch_id, ["kind", "day"])
    log = spark.read.schema(LOG).parquet(f"{home}/log").where(F.col("batch") <= batch_id)
    touched = log.where(F.col("batch") == batch_id).groupBy("rule_name").agg(F.min("eval_ts").alias("from_ts"))
    first_day = touched.agg(F.min(utc_date("from_ts"))).first()[0]

    ticks = A.evaluation_ticks(log.where(F.col("kind") == "tick"))
    seeds = _seeds(spark, home, ticks, touched, batch_id)
    again = ticks.join(touched, "rule_name").where(F.col("eval_ts") >= F.col("from_ts")).drop("from_ts")
    results = log.where((F.col("kind") == "row") & (F.col("day") >= F.lit(first_day)))
    results = results.join(again, ["rule_name", "eval_ts"], "left_semi")
    conditions = A.alert_conditions(A.alert_instances(results, alert_rules), alert_rules)

    # Known instances over all these ticks of their rule; new ones from their first breach.
    known = seeds.select("rule_name", "instance", "labels", F.lit(None).cast("timestamp").alias("first_ts"))
    fresh = conditions.where(F.col("breach")).join(seeds.select("rule_name", "instance"),
                                                   ["rule_name", "instance"], "left_anti")
    fresh = fresh.groupBy("rule_name", "instance").agg(F.min("eval_ts").alias("first_ts"),
                                                       F.first("labels").alias("labels"))
    instances = known.unionByName(fresh.select("rule_name", "instance", "labels", "first_ts"))
    grid = instances.join(again, "rule_name").where(
        F.col("first_ts").isNull() | (F.col("eval_ts") >= F.col("first_ts"))
    )
    grid = grid.join(conditions.select("rule_name", "instance", "eval_ts", "value", "breach"),
                     ["rule_name", "instance", "eval_ts"], "left")
    grid = grid.select(
        "rule_name", "instance", "labels", "eval_ts", "failed", "value",
        (F.coalesce(F.col("breach"), F.lit(False)) & ~F.col("failed")).alias("b"),
        F.lit(False).alias("_seed"),
    )
    seed_rows = seeds.select(
        "rule_name", "instance", "labels", "eval_ts", F.lit(False).alias("failed"),
        F.lit(None).cast("double").alias("value"), "b", F.lit(True).alias("_seed"),
        F.col("run_start").alias("_seed_start"), F.col("firing").alias("_seed_firing"),
        F.col("state").alias("_seed_state"), F.col("last_value").alias("_seed_value"),
    )
    advanced = A.alert_states(grid.unionByName(seed_rows, allowMissingColumns=True), alert_rules)
    _write(advanced.withColumn("day", utc_date("eval_ts")), f"{home}/out", batch_id, ["day"])
    _write(touched, f"{home}/rewinds", batch_id, [])


def stream_alert_states(results: DataFrame, alert_rules: DataFrame, home: str,
                        available_now: bool = True) -> StreamingQuery:
    """Start the incremental alert-state stream; its state lives in ``home``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        advance(batch.sparkSession, home, alert_rules, batch, batch_id)

    w = results.writeStream.option("checkpointLocation", f"{home}/checkpoint")
    if available_now:
        w = w.trigger(availableNow=True)
    return w.foreachBatch(write).start()


def read_states(spark: SparkSession, home: str) -> DataFrame:
    """The state of every instance at every settled tick."""
    return _current(spark, home).select(
        "rule_name", "instance", "labels", "eval_ts", "state", "prev_state", "value", "last_value"
    )
