"""Streaming sources and the folders a stream keeps its state in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from betwatch.config import LIVE, SLOT
from betwatch.sources.storage import job_dir
from betwatch.sources.tables import BET_COLUMNS, SCHEMAS


def table_stream(spark: SparkSession, folder: str, schema: T.StructType, glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of ``folder`` (optionally matching ``glob``) as a stream,
    read with a declared schema in file order."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def sample_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` in ``data_dir``, stored as the file ``<name>.parquet`` or
    as a folder of files with that name, as a stream."""
    # As a pattern, since Spark takes a plain path for the base folder of a partitioned table.
    return table_stream(spark, f"{data_dir}/{name}.{{parquet}}", SCHEMAS[name])


def tagged_feeds(slots: DataFrame, live: DataFrame, tag: str = "game_type") -> DataFrame:
    """Both feed streams (or tables) as one, tagged ``slot`` / ``live``."""
    return slots.select(F.lit(SLOT).alias(tag), *BET_COLUMNS).unionByName(
        live.select(F.lit(LIVE).alias(tag), *BET_COLUMNS)
    )


def stream_home(spark: SparkSession, job: str, source: str, *parameters: object) -> str:
    """Stable folder of one stream over one source: its checkpoint and output.

    Restarting the same job on the same source with the same parameters
    resumes from the checkpoint; any other run gets its own folder.
    """
    return job_dir(spark, job, source, *parameters)
