"""From raw documents to token ids of a clean training corpus.

Each stage takes all documents that the one before kept and returns those it
keeps, with the columns of ``documents``; the last returns token ids. A stage
decides on rows, not ids: its input is read from Parquet files, whose row
numbers tell apart rows without an id and rows that share one.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from betwatch.llm.bpe import encode_texts
from betwatch.llm.decontamination import benchmark_hits
from betwatch.llm.exact_dedup import exact_duplicates
from betwatch.llm.jobs import ACCEPT, table, vocabulary
from betwatch.llm.near_dedup import near_duplicates
from betwatch.llm.quality import quality_scores
from betwatch.llm.text import join_keys, pinned
from betwatch.sources.storage import job_dir


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a distinct ``row_key`` per row: the id, or an unused number if it is null or repeated."""
    shared = pinned(docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").select("doc_id"))
    if shared.isEmpty():
        return docs.withColumn("row_key", F.col("doc_id"))
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    placed = docs.select("*", place.alias("place"))
    ids = placed.select("doc_id", "place")
    unclear = ids.where("doc_id is null").union(join_keys(ids, shared.where("doc_id is not null"), "doc_id").select("doc_id", "place"))
    for seed in itertools.count():
        # Mostly above the ids, so that of equal texts one with an id stays.
        key = F.xxhash64("place", F.lit(seed)).bitwiseAND(F.lit((1 << 63) - 1))
        keys = pinned(unclear.select("place", key.alias("new_key")))
        used = docs.select(F.col("doc_id").alias("new_key")).where("new_key is not null")
        twice = keys.groupBy("new_key").count().where("count > 1")
        if twice.isEmpty() and join_keys(used, keys.select("new_key"), "new_key").isEmpty():
            break
    return join_keys(placed, keys, "place", "left").select(*docs.columns, F.coalesce("new_key", "doc_id").alias("row_key"))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The ``keyed`` documents less the rejected rows, without their keys."""
    keys = pinned(rejected.select("row_key").distinct())
    return join_keys(docs, keys, "row_key", "left_anti").select(*[c for c in docs.columns if c != "row_key"])


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    docs = keyed(docs)
    labels = table(spark, data_dir, "labels").join(docs.select("doc_id", "row_key"), "doc_id")
    scores = quality_scores(docs, labels, F.lit(True), id_col="row_key")
    return _without(docs, scores.where(F.col("score") < ACCEPT))


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text, up to white space."""
    docs = keyed(docs)
    return _without(docs, exact_duplicates(docs, id_col="row_key").where("not kept"))


def distinct_contents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    docs = keyed(docs)
    return _without(docs, near_duplicates(docs, id_col="row_key").where("not kept"))


def unseen_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    docs = keyed(docs)
    hits = benchmark_hits(docs, table(spark, data_dir, "benchmark"), id_col="row_key")
    return _without(docs, hits.where("size(items) > 0"))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document."""
    ids = encode_texts(docs, vocabulary("word_bpe_49k.json"))
    return ids.select("doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", good_quality),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_contents),
    ("benchmark passages", unseen_benchmarks),
    ("token ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``, saving each result in the shared folder."""
    folder = f"{job_dir(spark, 'corpus')}/{uuid.uuid4().hex}"
    docs = table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
