"""Repeated passages, found by hashing runs of lines.

Lines are cut at sentence ends, and long sentences at places that the words
around them choose, so that a copy falls into the same units wherever it
starts. Runs of units that are just long enough for a passage are compared.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from betwatch.llm.text import IS_BLANK, encoded, hash_runs, hash_words, lowered, map_batches, mixed, pinned

#: Words on either side among which a cut has the lowest rank.
CUT_REACH = 4
#: Repeated text of fewer words is boilerplate, not a passage.
PASSAGE_WORDS = 24
#: Share of the texts in which the most frequent runs are sought, and how many of them there can be.
HOT_SAMPLE = 0.02
HOT_RUNS = 5000

IS_CLOSING = np.isin(np.arange(256), list(b"*%&$#)]}\"'"))
IS_STOP = np.isin(np.arange(256), list(b".!?"))
NEWLINE = 10


def _words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in characters of all texts, and whether a line or sentence ends there."""
    data = np.frombuffer(b"\n" + b"\n".join(map(encoded, texts)) + b"\n", np.uint8)
    edges = np.flatnonzero(np.diff(IS_BLANK[data].view(np.int8)))
    starts, ends = edges[::2] + 1, edges[1::2] + 1
    last = np.maximum.accumulate(np.where(IS_CLOSING[data], 0, np.arange(len(data), dtype=np.int32)))[ends - 1]
    newlines = np.flatnonzero(data == NEWLINE)
    line_ends = newlines[np.searchsorted(newlines, ends)] < np.append(starts[1:], len(data))
    characters = np.cumsum(data & 0xC0 != 0x80)
    return characters[starts] - 2, characters[ends] - 2, line_ends | (last >= starts) & IS_STOP[data[last]]


def _cuts(hashes: np.ndarray, owners: np.ndarray, natural: np.ndarray) -> np.ndarray:
    """Words that end a unit: those of the lowest rank within CUT_REACH words.

    Line and sentence ends have rank 0, as has what lies outside a text.
    """
    places = np.arange(len(hashes)) + CUT_REACH * (owners + 1)
    ranks = np.zeros(places[-1] + CUT_REACH + 1 if len(places) else 0, np.uint64)
    ranks[places] = np.where(natural, np.uint64(0), hashes | np.uint64(1))
    lowest = np.ones(len(hashes), bool)
    for step in range(1, CUT_REACH + 1):
        lowest &= (ranks[places] <= ranks[places - step]) & (ranks[places] <= ranks[places + step])
    return np.flatnonzero(lowest)


def _shortest_runs(cuts: np.ndarray, owners: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of the runs of whole units that have ``least`` words, but not without their first or last unit.

    Every unit of a longer run lies in one of them.
    """
    ends = cuts + 1
    starts = np.concatenate([[0], ends[:-1]]).astype(ends.dtype)
    after = np.searchsorted(ends, starts + least)
    before = np.searchsorted(starts, ends - least, "right") - 1
    units = np.arange(len(ends))
    first, last = np.concatenate([units, before]), np.concatenate([after, units])
    inside = (first >= 0) & (last < len(ends))
    first, last = first[inside], last[inside]
    same = owners[starts[first]] == owners[starts[last]]
    first, last = np.divmod(np.unique(first[same] * len(ends) + last[same]), max(1, len(ends)))
    return starts[first], ends[last]


def _runs(least: int) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """Place and digest of each shortest run; letter case and white space do not count."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch["body"].to_pylist()
        hashes, offsets = hash_words([lowered(t) for t in texts])
        owners = np.repeat(np.arange(len(texts)), np.diff(offsets))
        starts, ends, natural = _words(texts)
        first, end = _shortest_runs(_cuts(hashes, owners, natural), owners, least)
        text = owners[first]
        begins = np.cumsum([0, *(len(t or "") + 1 for t in texts)])[text]
        columns = [starts[first] - begins, ends[end - 1] - begins, first - offsets[text], end - offsets[text]]
        digests = [hash_runs(h, first, end).view(np.int64) for h in (hashes, mixed(~hashes))]
        return pa.RecordBatch.from_arrays(
            [*(batch[c].take(pa.array(text)) for c in ("id", "text_key")), *[pa.array(x.astype(np.int32)) for x in columns], *map(pa.array, digests)],
            ["id", "text_key", "start", "end", "word", "word_end", "high", "low"],
        )

    return run


def _first_runs(least: int, high: np.ndarray, low: np.ndarray) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """Only the first of each run with one of the digests (``high``, ``low``) in a batch."""
    runs = _runs(least)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = runs(batch).to_pandas()
        found = found[found["high"].isin(high) & found["low"].isin(low)]
        first = found.sort_values(["id", "text_key", "start"]).drop_duplicates(["high", "low"])
        return pa.RecordBatch.from_pandas(first, preserve_index=False)

    return run


def repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", passage_words: int = PASSAGE_WORDS
) -> DataFrame:
    """Passages to remove because earlier text is equal.

    The order is by id, then by place in the text. Runs of whole units with
    ``passage_words`` words or more that equal earlier ones are found; those
    that touch or overlap are one passage, and the first occurrence of each
    unit stays. Returns one row per passage: the id, ``start`` and ``end``
    (characters of the original text), ``n_words``, ``kept_id`` and
    ``kept_start`` of the text that its beginning repeats, and ``text_key``, a
    hash of the text, which tells apart texts that share an id. Null and empty
    texts and rows without an id have no passages. Repeated rows (equal id and
    text) count as one text and have the same passages. Other columns are
    ignored.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("body")
    )
    schema = "id long, text_key long, start int, end int, word int, word_end int, high long, low long"
    runs = map_batches(texts, _runs(passage_words), schema)
    place = F.struct("id", "text_key", "start")

    # Runs that hold a large share of all rows get their first occurrence from an aggregate and are dealt over many tasks.
    sample = pinned(map_batches(texts.sample(HOT_SAMPLE, seed=1), _runs(passage_words), schema).select("high", "low"))
    often = max(100, sample.count() // HOT_RUNS)
    hot = sample.groupBy("high", "low").count().where(F.col("count") >= often).select("high", "low").collect()
    digests = [np.array([r[i] for r in hot], np.int64) for i in (0, 1)]
    firsts = map_batches(texts if hot else texts.limit(0), _first_runs(passage_words, *digests), schema)
    hot_first = pinned(firsts.groupBy("high", "low").agg(F.min(place).alias("hot_first")))
    share = F.when(F.col("hot_first").isNotNull(), F.pmod(F.xxhash64("text_key", "start"), F.lit(1024)))
    equal = Window.partitionBy("high", "low", share).orderBy("id", "text_key", "start").rowsBetween(Window.unboundedPreceding, 0)
    later = (
        runs.join(F.broadcast(hot_first), ["high", "low"], "left")
        .withColumn("first", F.coalesce("hot_first", F.first(place).over(equal)))
        .where(place != F.col("first")).drop("high", "low", "hot_first")
    )
    in_text = Window.partitionBy("id", "text_key").orderBy("word", "word_end")
    covered = F.max("word_end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    return (
        later.withColumn("apart", F.coalesce(F.col("word") > covered, F.lit(True)).cast("int"))
        .withColumn("passage", F.sum("apart").over(in_text))
        .groupBy("id", "text_key", "passage")
        .agg(
            F.min("start").alias("start"), F.max("end").alias("end"),
            (F.max("word_end") - F.min("word")).cast("long").alias("n_words"),
            F.min(F.struct("start", "first")).alias("source"),
        )
        .select(
            F.col("id").alias(id_col), "start", "end", "n_words",
            F.col("source.first.id").alias("kept_id"), F.col("source.first.start").alias("kept_start"), "text_key",
        )
    )


def without_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the characters of ``passages`` (from :func:`repeated_passages`)
    cut from their texts; texts without passages stay as they are."""
    cuts = passages.groupBy(F.struct(F.col(id_col).alias("id"), "text_key").alias("at")).agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans")
    )
    rows = docs.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key")).alias("at"), F.struct("*").alias("doc"))
    whole = F.col("doc")[text_col]
    starts = F.expr("concat(array(0), transform(spans, s -> s.end))")
    ends = F.concat(F.expr("transform(spans, s -> s.start)"), F.array(F.length(whole)))
    kept = F.transform(F.arrays_zip(starts.alias("s"), ends.alias("e")), lambda x: F.substring(whole, x["s"] + 1, x["e"] - x["s"]))
    text = F.when(F.col("spans").isNull(), whole).otherwise(F.array_join(kept, ""))
    return rows.join(cuts, "at", "left").select(*[text.alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns])
