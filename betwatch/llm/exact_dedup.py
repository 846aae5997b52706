"""Exact duplicates by exchanging compressed fingerprints instead of texts.

Each input partition sends its sorted 64-bit fingerprints, Golomb-Rice coded,
to the owners of the fingerprint ranges. An owner answers every sender with a
bitmap of the fingerprints that others hold too. Only texts with such a
fingerprint are then shuffled and compared byte by byte.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from betwatch.llm.text import join_keys, pinned

#: Fingerprints that one owner decodes at once (8 bytes each).
OWNER_PRINTS = 4_000_000


def golomb_encode(values: np.ndarray) -> tuple[int, bytes]:
    """Rice code of ascending distinct unsigned values: parameter and bits."""
    gaps = np.diff(values, prepend=np.uint64(0))
    shift = max(0, int(float(values[-1]) / len(values)).bit_length() - 1)
    tops = (gaps >> np.uint64(shift)).astype(np.int64)
    ends = np.cumsum(tops + 1)
    unary = np.zeros(ends[-1], np.uint8)
    unary[ends - 1] = 1
    rests = (gaps[:, None] >> np.arange(shift, dtype=np.uint64)).astype(np.uint8) & 1
    return shift, np.packbits(np.concatenate([unary, rests.ravel()])).tobytes()


def golomb_decode(shift: int, n: int, code: bytes) -> np.ndarray:
    """The ``n`` values of ``golomb_encode``."""
    bits = np.unpackbits(np.frombuffer(code, np.uint8))
    ends = np.flatnonzero(bits)[:n]
    tops = np.diff(ends, prepend=-1) - 1
    rests = bits[ends[-1] + 1 :][: n * shift].reshape(n, shift).astype(np.uint64)
    low = (rests << np.arange(shift, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return np.cumsum((tops.astype(np.uint64) << np.uint64(shift)) + low, dtype=np.uint64)


def _send(owner_bits: int):
    """One coded list per owner from the fingerprints of one partition."""

    def run(frames):
        sender, prints = 0, [np.zeros(0, np.uint64)]
        for frame in frames:
            if len(frame):
                sender = frame["sender"].iloc[0]
                prints.append(frame["print"].to_numpy().view(np.uint64))
        values = np.unique(np.concatenate(prints))
        owners = (values >> np.uint64(64 - owner_bits)).astype(np.int64) if owner_bits else np.zeros(len(values), np.int64)
        rows = []
        for owner, part in zip(*_split(owners, values)):
            shift, code = golomb_encode(part & np.uint64((1 << (64 - owner_bits)) - 1))
            rows.append((sender, owner, shift, len(part), code))
        yield pd.DataFrame(rows, columns=["sender", "owner", "shift", "n", "code"])

    return run


def _split(keys: np.ndarray, values: np.ndarray) -> tuple[list[int], list[np.ndarray]]:
    """``values`` cut where their ascending ``keys`` change."""
    distinct, starts = np.unique(keys, return_index=True)
    return distinct.tolist(), np.split(values, starts[1:]) if len(distinct) else []


def _answer(frame: pd.DataFrame) -> pd.DataFrame:
    """For each sender, a bitmap of its fingerprints that another sender has."""
    lists = [golomb_decode(s, n, c) for s, n, c in zip(frame["shift"], frame["n"], frame["code"])]
    values, counts = np.unique(np.concatenate(lists), return_counts=True)
    shared = values[counts > 1]
    bitmaps = [np.packbits(np.isin(x, shared, assume_unique=True)).tobytes() for x in lists]
    return frame[["sender", "owner", "n"]].assign(bitmap=bitmaps)


def _suspects(prints: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
    """A sender's fingerprints that it holds twice or that its bitmaps mark."""
    values, counts = np.unique(prints["print"].to_numpy().view(np.uint64), return_counts=True)
    answers = answers.sort_values("owner")
    bits = [np.unpackbits(np.frombuffer(b, np.uint8))[:n] for n, b in zip(answers["n"], answers["bitmap"])]
    marked = np.concatenate(bits).astype(bool) if bits else np.zeros(len(values), bool)
    return pd.DataFrame({"print": values[marked | (counts > 1)].view(np.int64)})


def shared_prints(prints: DataFrame) -> DataFrame:
    """Fingerprints (``print``) that occur in more than one row.

    ``prints`` has the columns ``sender`` (its partition) and ``print`` and
    must be saved, so that a repeated task sends the same list.
    """
    total = prints.count()
    partitions = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    owner_bits = max(partitions, total // OWNER_PRINTS).bit_length()
    sent = prints.mapInPandas(_send(owner_bits), "sender int, owner long, shift int, n long, code binary")
    answers = sent.groupBy("owner").applyInPandas(_answer, "sender int, owner long, n long, bitmap binary")
    return (
        prints.groupBy("sender")
        .cogroup(answers.groupBy("sender"))
        .applyInPandas(_suspects, "print long")
        .distinct()
    )


def normalised(text: Column) -> Column:
    """Each run of white space as one space; null as the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group rows whose texts are equal up to white space.

    Returns one row per input row: the id, ``keep_id`` (smallest id of the
    equal texts), ``group_size``, ``kept`` and ``text_sha256`` of the
    normalised text. Null texts are empty texts. Rows with a null id count in
    their group but are kept only if the whole group has no id; repeated rows
    of the kept id all stay. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("body"))
    digests = pinned(
        texts.select(
            "id",
            F.spark_partition_id().alias("sender"),
            F.xxhash64("body").alias("print"),
            F.unhex(F.sha2("body", 256)).alias("digest"),
        )
    )
    suspects = pinned(shared_prints(digests.select("sender", "print")))
    # Grouping by the text itself compares every byte; copies meet map-side first.
    groups = (
        join_keys(texts.withColumn("print", F.xxhash64("body")), suspects, "print")
        .groupBy("print", "body")
        .agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select(F.unhex(F.sha2("body", 256)).alias("digest"), "keep_id", "group_size")
    )
    keep_id = F.coalesce("keep_id", "id")
    return join_keys(digests, pinned(groups), "digest", "left").select(
        F.col("id").alias(id_col),
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
