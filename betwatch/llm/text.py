"""Words and word hashes of whole Arrow batches, without a Python loop per word."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from betwatch.sources.storage import ensure_checkpoint_dir, job_dir

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
BLANK = re.compile(rb"[\x09-\x0D\x20]")
IS_BLANK = np.zeros(256, bool)
IS_BLANK[[*range(9, 14), 32]] = True

PIECE = 1 << 20  # bytes hashed at once, which bounds the work arrays
BATCH_BYTES = 4 << 20
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 62, 256, dtype=np.uint64)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

#: Rows that may be broadcast as join keys (16 bytes each); more are joined by a shuffle.
BROADCAST_KEYS = 2_000_000


def encoded(text: str | None) -> bytes:
    """UTF-8 bytes of a text; null is empty."""
    return text.encode("utf-8", "surrogatepass") if text else b""


def lowered(text: str | None) -> bytes:
    """UTF-8 bytes with A-Z in lower case; null is empty."""
    return encoded(text).translate(LOWER)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def _pieces(texts: list[bytes]) -> Iterator[tuple[list[int], list[bytes]]]:
    """Texts in groups of about PIECE bytes; longer ones are cut at white space."""
    owners, parts, size = [], [], 0
    for i, text in enumerate(texts):
        at = 0
        while at < len(text):
            cut = BLANK.search(text, at + PIECE) if len(text) - at > PIECE else None
            end = cut.start() if cut else len(text)
            owners.append(i)
            parts.append(text[at:end])
            size += end - at
            at = end
            if size >= PIECE:
                yield owners, parts
                owners, parts, size = [], [], 0
    if parts:
        yield owners, parts


def hash_words(texts: list[bytes], letters: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all white-space separated words, and where each text's begin.

    Text ``i`` has the hashes ``[offsets[i], offsets[i + 1])``. The hash of a
    word is a difference of prefix sums of byte codes times powers of one
    base, shifted back to the word's start. With ``letters``, only so many
    first bytes of a word count.
    """
    hashes, counts = [], np.zeros(len(texts) + 1, np.int64)
    for owners, parts in _pieces(texts):
        data = np.frombuffer(b"\n" + b"\n".join(parts) + b"\n", np.uint8)
        edges = np.flatnonzero(np.diff(IS_BLANK[data].view(np.int8)))
        starts, ends = edges[::2] + 1, edges[1::2] + 1
        if letters:
            ends = np.minimum(ends, starts + letters)
        powers, inverses = _powers_to(len(data))
        sums = np.cumsum(BYTE_CODES[data] * powers, dtype=np.uint64)
        hashes.append(mixed((sums[ends - 1] - sums[starts - 1]) * inverses[starts]))
        part_ends = np.cumsum([len(p) + 1 for p in parts])
        found = np.diff(np.searchsorted(starts, part_ends, "right"), prepend=0)
        np.add.at(counts, np.asarray(owners) + 1, found)
    return np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), np.cumsum(counts)


def hash_runs(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the runs of words ``[starts, ends)``; equal runs are equal wherever they start."""
    powers, inverses = _powers_to(len(hashes) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers[:-1], dtype=np.uint64)])
    return mixed((sums[ends] - sums[starts]) * inverses[starts])


def map_batches(rows: DataFrame, task: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``task`` to all rows, in Arrow batches of about BATCH_BYTES."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = max(1, batch.num_rows * BATCH_BYTES // max(1, batch.nbytes))
            for start in range(0, batch.num_rows, size):
                yield task(batch.slice(start, size))

    return rows.mapInArrow(run, schema)


def pinned(rows: DataFrame) -> DataFrame:
    """``rows`` saved in the shared checkpoint folder, so that a lost executor
    costs a read and later steps see the same rows."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, job: str) -> DataFrame:
    """``rows`` saved as Parquet in a new folder of ``job``, for later steps that read only some columns."""
    path = f"{job_dir(rows.sparkSession, job)}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def numbered(texts: DataFrame) -> DataFrame:
    """``texts`` saved with a distinct ``id`` per row, which holds a row number and the old ``id``.

    Partial results of several scans can then be merged by row.
    """
    return pinned(texts.withColumn("id", F.struct(F.monotonically_increasing_id().alias("row"), "id")))


def join_keys(
    rows: DataFrame, keys: DataFrame, on: str | list[str], how: str = "left_semi", most: int = BROADCAST_KEYS
) -> DataFrame:
    """Join ``rows`` with ``keys`` (saved, one row per key) without moving
    ``rows`` while the keys are few; beyond ``most`` both sides shuffle."""
    small = keys.limit(most + 1).count() <= most
    return rows.join(F.broadcast(keys) if small else keys, on, how)
