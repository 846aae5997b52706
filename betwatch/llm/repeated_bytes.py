"""Every byte of long repeated strings, found by parsing texts into phrases.

The least hash of a few bytes among a string's first places marks its trigger,
which goes with the string wherever it is copied to. The string is then named
by its trigger and its distance from it, and strings whose distances fall
into the same slice are judged together: what all of them share is their core,
what they span is their cover. If a slice's core occurs once, none of its
strings is repeated; if its cover occurs again, all are. Only slices between
the two are cut into smaller ones, so that most of a corpus is settled with a
few rows per hundred bytes, however large a group of copies is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from betwatch.llm.text import BROADCAST_KEYS, BYTE_CODES, encoded, hash_runs, join_keys, map_batches, pinned, stored

PIECE = 1 << 17  # bytes sliced at once, which bounds the work arrays
#: A string's trigger is among its first so many places; the more, the fewer triggers and slices.
TRIGGER_PLACES = 256
COVER_CODES = np.random.default_rng(13).integers(1, 1 << 62, 256, dtype=np.uint64)
TRIGGER_CODES = (BYTE_CODES >> np.uint64(30)).astype(np.uint32)
#: Strings judged together, from the first look to the last.
SLICES = (128, 8, 1)

ROW = "row long, start int, last int, core long, cover long, n int"


def _groups(texts: list[bytes], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Texts (number, first byte, bytes) in groups of about PIECE bytes.

    Longer ones are cut so that each string of ``length`` bytes is whole in
    exactly one part.
    """
    group, size = [], 0
    for number, text in enumerate(texts):
        for at in range(0, len(text) - length + 1, PIECE):
            part = text[at : at + PIECE + length - 1]
            if group and size + len(part) > PIECE:
                yield group
                group, size = [], 0
            group.append((number, at, part))
            size += len(part)
    if group:
        yield group


def _slices(length: int, size: int) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """Slices of at most ``size`` strings: first and last start, core and cover.

    With a column ``open``, only strings that start in its spans count.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [encoded(t) for t in batch["body"].to_pylist()]
        spans = _spans(batch["open"]) if "open" in batch.schema.names else None
        found = [np.zeros((6, 0), np.int64)]
        for group in _groups(texts, length):
            data = np.frombuffer(b"".join(part for *_, part in group), np.uint8)
            ends = np.cumsum([len(part) for *_, part in group])
            begins = np.concatenate([[0], ends[:-1]])
            wanted = np.zeros(len(data) + 1, np.int8 if spans is None else np.int32)
            for (number, at, part), begin in zip(group, begins):
                first, last = (x - at for x in spans[number]) if spans else (np.zeros(1, int), np.full(1, len(part)))
                first, last = np.maximum(first, 0), np.minimum(last, len(part) - length)
                inside = first <= last
                np.add.at(wanted, begin + first[inside], 1)
                np.add.at(wanted, begin + last[inside] + 1, -1)
            starts = np.flatnonzero(np.cumsum(wanted, dtype=wanted.dtype)).astype(np.int32)
            first, last, core = _sliced(_triggers(data, length)[starts], starts, size)
            cores = hash_runs(BYTE_CODES[data], core, core + length - size + 1)
            covers = hash_runs(COVER_CODES[data], first, last + length)
            # Successive equal strings, as in long runs of one character, repeat each other.
            new = np.flatnonzero(np.append(True, (cores[1:] != cores[:-1]) | (covers[1:] != covers[:-1]) | (first[1:] != last[:-1] + 1)))[: len(cores)]
            runs = np.diff(np.append(new, len(cores)))
            owner = np.searchsorted(ends, first[new], "right")
            numbers, ats = (np.array([part[i] for part in group]) for i in (0, 1))
            shift = (ats - begins)[owner]
            found.append(np.stack([
                numbers[owner], first[new] + shift, last[new + runs - 1] + shift,
                cores[new].view(np.int64), covers[new].view(np.int64), np.minimum(runs, 2),
            ]))
        number, first, last, core, cover, n = np.concatenate(found, 1)
        small = [pa.array(x.astype(np.int32)) for x in (first, last)]
        return pa.RecordBatch.from_arrays(
            [batch["row"].take(pa.array(number)), *small, pa.array(core), pa.array(cover), pa.array(n.astype(np.int32))],
            ["row", "start", "last", "core", "cover", "n"],
        )

    return run


def _triggers(data: np.ndarray, length: int) -> np.ndarray:
    """The trigger of the string that starts at each place: of its first places, the first with the least hash."""
    hashes, width = TRIGGER_CODES[data], 1
    while width < 16 and 4 * width <= length:
        hashes[:-width] = hashes[:-width] * np.uint32(0x9E3779B1 + 2 * width) + hashes[width:]
        width *= 2
    least = hashes.astype(np.uint64) << np.uint64(32) | np.arange(len(data), dtype=np.uint64)
    places, seen = min(TRIGGER_PLACES, length - width + 1), 1
    while seen < places:
        step = min(seen, places - seen)
        np.minimum(least[:-step], least[step:], out=least[:-step])
        seen += step
    return least.astype(np.uint32).view(np.int32)


def _sliced(triggers: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last start of each slice, and where its core begins.

    A slice holds successive starts that have the same trigger and are
    ``k * size`` to ``(k + 1) * size - 1`` bytes before it.
    """
    number = (triggers - starts) // np.int32(size)
    new = (triggers[1:] != triggers[:-1]) | (number[1:] != number[:-1]) | (starts[1:] != starts[:-1] + 1)
    at = np.flatnonzero(np.append(True, new))[: len(starts)]
    first, last = starts[at], starts[np.append(at[1:], len(starts))[: len(at)] - 1]
    return first, last, triggers[at] - number[at] * size


def _merged(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Adjoining spans of a text as one, which leaves few rows of a text that is repeated whole."""
    row, start, last = (batch[c].to_numpy() for c in ("row", "start", "last"))
    order = np.lexsort((start, row))
    row, start, last = row[order], start[order], last[order]
    at = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (start[1:] != last[:-1] + 1)))[: len(row)]
    columns = [row[at], start[at], last[np.append(at[1:], len(row))[: len(at)] - 1]]
    return pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["row", "start", "last"])


def _spans(lists: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """First and last start of the spans of each text, from the form of ``_with_spans``."""
    return [np.divmod(np.asarray(x.values if x.is_valid else [], np.int64), 1 << 32) for x in lists]


def _with_spans(texts: DataFrame, spans: DataFrame, name: str, how: str) -> DataFrame:
    """``texts`` with the array ``name`` of their ``spans`` (saved: row, start, last), each as one number."""
    few = spans.limit(BROADCAST_KEYS + 1).count() <= BROADCAST_KEYS
    span = F.shiftleft(F.col("start").cast("long"), 32) + F.col("last")
    lists = spans.groupBy("row").agg(F.collect_list(span).alias(name))
    return texts.join(F.broadcast(lists) if few else lists, "row", how)


def _cut(length: int) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """Join the strings that start in ``repeated`` to spans, and take them out of the text."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, cuts, rest = [], [], []
        for body, (start, last) in zip(batch["body"].to_pylist(), _spans(batch["repeated"])):
            text, order = encoded(body), np.argsort(start)
            start, end = start[order], np.maximum.accumulate(last[order] + length)
            at = np.flatnonzero(np.append(True, start[1:] > end[:-1]))[: len(start)]
            start, end = start[at].tolist(), end[np.append(at[1:], len(end))[: len(at)] - 1].tolist()
            sizes.append(len(text))
            cuts.append([{"start": a, "end": b} for a, b in zip(start, end)])
            rest.append(b"".join(text[a:b] for a, b in zip([0, *end], [*start, len(text)])))
        spans = pa.array(cuts, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
        return pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(sizes, pa.int64()), spans, pa.array(rest, pa.binary())], ["id", "n_bytes", "spans", "kept"]
        )

    return run


def without_repeated_bytes(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Take out each byte that lies in a string of ``length`` bytes that also starts elsewhere.

    Texts are compared as UTF-8 bytes; strings lie within one text, may
    overlap, and are judged on the texts as given, so no copy stays. Returns
    one row per input row: the id, ``n_bytes``, the removed ``spans`` (start
    and end in bytes) and the bytes that are ``kept``. Null, empty and short
    texts keep all; repeated rows are copies of each other, also without an
    id. Other columns are ignored.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    texts = stored(texts, "repeated_bytes")
    repeated, within = None, texts.select("row", "body")
    for size in (min(s, length // 3 or 1) for s in SLICES):
        slices = stored(map_batches(within, _slices(length, size), ROW), "repeated_bytes")
        cores = slices.groupBy("core").agg(F.sum("n").alias("n"), (F.min("cover") == F.max("cover")).alias("alike"))
        slices = join_keys(slices, pinned(cores.where("n > 1").select("core", "alike")), "core", "inner")
        unlike = slices.where("not alike")
        covers = pinned(
            unlike.groupBy("core", "cover").agg(F.sum("n").alias("n"), F.min(F.struct("row", "start", "last")).alias("first"))
        )
        copies = join_keys(unlike, pinned(covers.where("n > 1").select("core", "cover")), ["core", "cover"])
        for found in (slices.where("alike"), copies):
            found = map_batches(found.select("row", "start", "last"), _merged, "row long, start int, last int")
            repeated = repeated.union(found) if repeated else found
        if size > 1:
            # One copy of each repeated cover goes along, as others may share a part of it.
            unclear = pinned(covers.where("n = 1").select("core").distinct())
            within = _with_spans(texts.select("row", "body"), pinned(join_keys(covers, unclear, "core").select("first.*")), "open", "inner")
    return map_batches(
        _with_spans(texts, pinned(repeated), "repeated", "left").select("id", "body", "repeated"),
        _cut(length), f"id {dict(texts.dtypes)['id']}, n_bytes long, spans array<struct<start: int, end: int>>, kept binary",
    ).withColumnRenamed("id", id_col)
