"""Exact token counts for every context length, from one histogram of encoded lengths."""

from __future__ import annotations

import base64

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from betwatch.llm.text import map_batches

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space of this length and more is encoded apart, as the pattern's search is too deep for it.
LONG_SPACE = regex.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")
_encodings: dict[int, tiktoken.Encoding] = {}


def _encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoder of a rank file's lines, built once a worker."""
    key = hash(ranks)
    if key not in _encodings:
        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        _encodings[key] = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=tokens, special_tokens={})
    return _encodings[key]


def count_tokens(encoding: tiktoken.Encoding, text: str) -> int:
    """Tokens of a text. The split pattern leaves the last character of white
    space to the word after it, so the rest of a long run is a piece of its own."""
    total, at = 0, 0
    for space in LONG_SPACE.finditer(text):
        end = space.end() - (space.end() < len(text))
        piece = text[space.start() : end].encode("utf-8")
        total += len(encoding.encode_ordinary(text[at : space.start()])) + len(encoding._encode_single_piece(piece))
        at = end
    return total + len(encoding.encode_ordinary(text[at:]))


def text_lengths(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of each whole text (``n_tokens``); null texts have none."""
    with open(rank_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoding = _encoding(ranks.value)
        return pa.RecordBatch.from_arrays(
            [batch["id"], pa.array([count_tokens(encoding, t or "") for t in batch["body"].to_pylist()], pa.int64())],
            ["id", "n_tokens"],
        )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    return map_batches(rows, run, "id long, n_tokens long").withColumnRenamed("id", id_col)


def context_totals(lengths: DataFrame, length_col: str = "n_tokens") -> DataFrame:
    """What a corpus holds at each context length that changes the answer.

    One row per distinct document length ``context``: ``docs`` of that length,
    ``docs_longer``, ``share_fitting`` (the quantile that the length is),
    ``tokens_kept`` when longer documents are cut to it, and ``tokens_lost``.
    Null lengths are ignored. Only the histogram, which is as long as there
    are distinct lengths, is ever in one task.
    """
    histogram = lengths.where(F.col(length_col).isNotNull()).groupBy(F.col(length_col).alias("context")).agg(F.count("*").alias("docs"))
    longer = Window.orderBy(F.desc("context")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy(F.desc("context")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tokens = F.col("docs") * F.col("context")
    docs_longer = F.coalesce(F.sum("docs").over(longer), F.lit(0))
    tokens_lost = F.coalesce(F.sum(tokens).over(longer), F.lit(0)) - docs_longer * F.col("context")
    return histogram.select(
        "context",
        "docs",
        docs_longer.alias("docs_longer"),
        (1 - docs_longer / F.sum("docs").over(every)).alias("share_fitting"),
        (F.sum(tokens).over(every) - tokens_lost).alias("tokens_kept"),
        tokens_lost.alias("tokens_lost"),
    )
