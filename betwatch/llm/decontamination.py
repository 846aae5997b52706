"""Benchmark passages in documents, found with one Aho-Corasick scan per text."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from betwatch.llm.text import encoded, map_batches, numbered

WINDOW = 10
#: Pattern bytes of one automaton; a larger benchmark is searched in several scans.
BLOCK_BYTES = 8_000_000

_is_word = re.compile(rb"[0-9A-Za-z\x80-\xFF]")
#: A-Z to lower case, every byte outside words to a space.
TO_WORDS = bytes(b if _is_word.match(bytes([b])) else 32 for b in range(256)).lower()
#: The same words in an original text.
ORIGINAL_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

HITS = "n_words long, hits array<struct<start:int,end:int>>, items array<long>"


def spaced_words(text: str | None) -> str:
    """The words of a text, each between single spaces, one character a byte."""
    return b" ".join([b"", *encoded(text).translate(TO_WORDS).split(), b""]).decode("latin-1")


def _windows(text: str | None, window: int) -> set[str]:
    words = spaced_words(text).split()
    size = min(window, len(words))
    return {f" {' '.join(words[i : i + size])} " for i in range(len(words) - size + 1)} if words else set()


def _blocks(benchmark: Iterator, window: int) -> Iterator[dict[str, set[int]]]:
    """Items by window, in blocks of bounded size."""
    block: dict[str, set[int]] = {}
    size = 0
    for item, text in benchmark:
        for words in _windows(text, window):
            size += 0 if words in block else len(words)
            block.setdefault(words, set()).add(item)
        if size > BLOCK_BYTES:
            yield block
            block, size = {}, 0
    yield block


def _automaton(block: dict[str, set[int]]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for words, items in block.items():
        found.add_word(words, (words.count(" ") - 1, tuple(items)))
    found.make_automaton()
    return found


def _scan(block: dict[str, set[int]]) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    built: list[ahocorasick.Automaton] = []

    def hits(automaton: ahocorasick.Automaton, text: str | None) -> tuple[int, list, list]:
        words = spaced_words(text)
        n_words = max(0, words.count(" ") - 1)
        matches = list(automaton.iter(words)) if block else []
        if not matches:
            return n_words, [], []
        spaces = np.flatnonzero(np.frombuffer(words.encode("latin-1"), np.uint8) == 32)
        hit, items = np.zeros(n_words, bool), set()
        for at, (size, found) in matches:
            last = np.searchsorted(spaces, at)
            hit[last - size : last] = True
            items.update(found)
        spans = [m.span() for m in ORIGINAL_WORD.finditer(text)]
        return n_words, [dict(start=spans[i][0], end=spans[i][1]) for i in np.flatnonzero(hit)], sorted(items)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not built:
            built.append(_automaton(block))
        n_words, spans, items = zip(*(hits(built[0], t) for t in batch["body"].to_pylist()))
        span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(n_words, pa.int64()), pa.array(spans, span), pa.array(items, pa.list_(pa.int64()))],
            ["id", "n_words", "hits", "items"],
        )

    return run


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """Find every run of ``window`` words that a document shares with a benchmark item.

    Returns one row per document: the id, ``n_words``, ``hits`` (start and end
    in the original text of each word inside a shared run) and ``items``
    (ids of the items found). An item with fewer words is one run. Null and
    empty texts have no words; benchmark rows without an id are ignored, and
    so are other columns. A benchmark beyond BLOCK_BYTES is searched in
    several scans of a saved copy; only documents with hits are then merged, by row.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    items = benchmark.where(F.col(item_col).isNotNull()).select(item_col, item_text_col)
    blocks = list(_blocks(items.toLocalIterator(), window))
    if len(blocks) > 1:
        texts = numbered(texts)
    scans = [map_batches(texts, _scan(block), f"id {texts.schema['id'].dataType.simpleString()}, {HITS}") for block in blocks]
    rows = scans[0]
    if len(scans) > 1:
        for scan in scans[1:]:
            rows = rows.union(scan.where("size(items) > 0"))
        rows = rows.groupBy("id").agg(
            F.max("n_words").alias("n_words"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("hits")))).alias("hits"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        ).withColumn("id", F.col("id.id"))
    return rows.withColumnRenamed("id", id_col)
