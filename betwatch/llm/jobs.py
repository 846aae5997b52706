"""The corpus operators with production parameters, over the tables of one folder.

Every job takes the folder holding ``documents``, ``labels``, ``benchmark``,
``pages`` and ``embeddings`` (each ``<name>.parquet``) and covers all their rows and whole
texts. Vocabulary files are read from ``tokenizers``, by default the folder in
the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from betwatch.llm.bpe import decode_ids, encode_texts
from betwatch.llm.clustering import centroid_clusters
from betwatch.llm.decontamination import benchmark_hits
from betwatch.llm.exact_dedup import exact_duplicates
from betwatch.llm.lexical_search import ranked_search
from betwatch.llm.lm_scoring import score_texts
from betwatch.llm.near_dedup import near_duplicates
from betwatch.llm.quality import quality_scores
from betwatch.llm.repeated_bytes import without_repeated_bytes
from betwatch.llm.substring_dedup import repeated_passages
from betwatch.llm.text import stored
from betwatch.llm.token_counts import context_totals, text_lengths
from betwatch.llm.toxicity import toxicity_scores
from betwatch.llm.warc import read_warc, write_warc
from betwatch.sources.storage import job_dir
from betwatch.sources.tables import table_path

#: Score from which a text counts as toxic, or as good.
ACCEPT = 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def vocabulary(name: str, tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def fold(parts: int) -> Column:
    """A stable part number of a document; null without an id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80% of their two-word shingles."""
    return near_duplicates(table(spark, data_dir, "documents"), width=2)


def passages_to_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of documents that repeat earlier text."""
    return repeated_passages(table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list the records read back."""
    folder = f"{job_dir(spark, 'warc')}/{uuid.uuid4().hex}"
    records = read_warc(write_warc(table(spark, data_dir, "pages"), folder), payloads=False)
    return records.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of all documents under models of nine tenths of them."""
    scores = score_texts(table(spark, data_dir, "documents"), fold(10) != 0)
    return scores.select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def token_digests(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of all documents' token ids and of the text decoded from them."""
    file = vocabulary("word_bpe_49k.json", tokenizers)
    ids = encode_texts(table(spark, data_dir, "documents"), file)
    ids = ids.select("doc_id", "ids", F.sha2("ids_text", 256).alias("ids_sha256"))
    return decode_ids(ids, file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    hits = benchmark_hits(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return hits.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
        "hits",
        "items",
    )


def context_lengths(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token totals of the documents for every context length."""
    lengths = text_lengths(table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.tiktoken", tokenizers))
    return context_totals(lengths)


def _decided(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select(
        "doc_id", F.coalesce(held_out, F.lit(True)).alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted")
    )


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from three quarters of the labels."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    return _decided(toxicity_scores(docs, labels, fold(4) != 2), fold(4) == 2)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are equal up to white space."""
    return exact_duplicates(table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents, learned from four fifths of the labels."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    return _decided(quality_scores(docs, labels, fold(5) != 0), fold(5) == 0)


def bytes_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of all documents without strings of 400 bytes that occur again."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return without_repeated_bytes(table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings in eight clusters, with each cluster's spread and a digest of its centroid."""
    found = stored(centroid_clusters(table(spark, data_dir, "embeddings")), "clusters")
    spread = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    within = F.array(*[F.lit(spread.get(c, 0)).cast("long") for c in range(max(spread, default=0) + 1)])
    return found.select(
        "vec_id", "cluster", "distance",
        within[F.col("cluster")].alias("cluster_inertia"),
        F.lit(sum(spread.values())).cast("long").alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"),
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents most like each benchmark item."""
    return ranked_search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
