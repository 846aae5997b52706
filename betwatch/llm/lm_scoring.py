"""Language-model scores by prediction by partial matching over bytes.

The model is a trie of byte contexts with the symbols that followed them. A
symbol unseen in the longest context costs an escape to the next shorter one,
where the symbols already ruled out are excluded. All counts come from one
aggregation over the training texts; every order follows from the longest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from betwatch.llm.text import hash_words, lowered, map_batches, numbered, pinned

ORDER = 5
#: Table rows of one broadcast model (about 12 bytes each); larger models are applied in blocks.
BLOCK_ROWS = 12_000_000
PIECE = 1 << 20
PAD, END = 13, 10  # white space, so neither occurs in a normalised text
SMOOTH = 0.1


class Lookup:
    """Rows of distinct 64-bit keys, found through hash buckets."""

    def __init__(self, keys: np.ndarray, *values: np.ndarray):
        self.shift = np.uint64(64 - max(1, len(keys).bit_length()))
        slots = self._slots(keys)
        order = np.argsort(slots, kind="stable")
        self.keys = keys[order]
        self.values = [v[order].astype(np.float32) for v in values]
        sizes = np.bincount(slots, minlength=1 << (64 - int(self.shift)))
        self.starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys ^ (keys >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key, or -1."""
        slots = self._slots(keys)
        at, ends = self.starts[slots], self.starts[slots + 1]
        rows = np.full(len(keys), -1, np.int32)
        left = np.flatnonzero(at < ends)
        while len(left):
            here = at[left]
            hit = self.keys[here] == keys[left]
            rows[left[hit]] = here[hit]
            left = left[~hit]
            at[left] += 1
            left = left[at[left] < ends[left]]
        return rows


def _sums(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, rows = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(rows, weights, len(distinct))


class ContextTrie:
    """Code lengths (log10) from the counts of all byte strings of one length.

    A key holds a symbol in its lowest byte and the bytes before it above;
    ``first`` and ``first_counts`` are the symbols' counts without context.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray, first: np.ndarray, first_counts: np.ndarray, order: int):
        self.order = order
        self.levels: list[tuple[Lookup, Lookup]] = []
        shorter, shorter_counts = first, first_counts.astype(float)
        parents, parent_totals = np.zeros(1, np.uint64), np.zeros(1)
        for k in range(order + 1):
            if k:
                edges, seen = _sums(grams & np.uint64((1 << (8 * (k + 1))) - 1), counts)
                below = shorter_counts[np.searchsorted(shorter, edges & np.uint64((1 << (8 * k)) - 1))]
            else:
                edges, seen, below = shorter, shorter_counts, np.zeros(len(shorter))
            contexts, rows = np.unique(edges >> np.uint64(8), return_inverse=True)
            total, kinds = np.bincount(rows, seen, len(contexts)), np.bincount(rows, minlength=len(contexts))
            alone = np.log10(seen / (total + kinds)[rows])
            # What exclusion leaves in the next shorter context, subtracted before rounding to 32 bits.
            parent = np.searchsorted(parents, contexts & np.uint64((1 << (8 * max(0, k - 1))) - 1))
            rest = parent_totals[parent] - np.bincount(rows, below, len(contexts))
            self.levels.append((Lookup(edges, seen, alone), Lookup(contexts, total, kinds, rest)))
            shorter, shorter_counts, parents, parent_totals = edges, seen, contexts, total
        self.unseen = -np.log10(max(1, 256 - len(first)))

    def logs(self, keys: np.ndarray) -> np.ndarray:
        """log10 probability of each key's symbol after the bytes before it."""
        out = np.zeros(len(keys))
        edges = self.levels[self.order][0]
        rows = edges.find(keys)
        out[rows >= 0] = edges.values[1][rows[rows >= 0]]
        left = np.flatnonzero(rows < 0)
        # Count that the symbols ruled out by longer contexts leave (-1: none are), and their kinds.
        rest, gone_kinds = np.full(len(left), -1.0), np.zeros(len(left))
        for k in range(self.order, -1, -1):
            edges, contexts = self.levels[k]
            own = keys[left] & np.uint64((1 << (8 * (k + 1))) - 1)
            context, edge = contexts.find(own >> np.uint64(8)), edges.find(own)
            known = context >= 0
            total, kinds, next_rest = (np.where(known, v[context], 0).astype(float) for v in contexts.values)
            kinds_left = kinds - gone_kinds * known
            share = np.where(known, np.where(rest < 0, total, rest) + kinds_left, 1)
            hit = edge >= 0
            out[left[hit]] += np.log10(edges.values[0][edge[hit]] / share[hit])
            escape = known & ~hit & (kinds_left > 0)
            out[left[escape]] += np.log10(kinds_left[escape] / share[escape])
            rest, gone_kinds = np.where(known, next_rest, rest)[~hit], np.where(known, kinds, gone_kinds)[~hit]
            left = left[~hit]
        out[left] += self.unseen
        return out


def _stream(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts' words between single spaces, each text padded in front and ended; and their starts."""
    parts = [bytes([PAD]) * order + b" ".join(t.split()) + bytes([END]) for t in texts]
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)])


def _grams(stream: np.ndarray, order: int) -> Iterator[tuple[int, np.ndarray]]:
    """Keys of the symbols from each offset on, in pieces of bounded size."""
    for start in range(order, len(stream), PIECE):
        data = stream[start - order : start + PIECE].astype(np.uint64)
        keys = data[order:].copy()
        for back in range(1, order + 1):
            keys |= data[order - back : len(data) - back] << np.uint64(8 * back)
        yield start, keys


def _is_symbol(keys: np.ndarray) -> np.ndarray:
    return keys & np.uint64(255) != PAD


def _count(order: int) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [lowered(t) for t in batch["body"].to_pylist()]
        found = [(False, *np.unique(keys[_is_symbol(keys)], return_counts=True)) for _, keys in _grams(_stream(texts, order)[0], order)]
        found.append((True, *np.unique(hash_words(texts)[0], return_counts=True)))
        kinds = np.repeat([kind for kind, _, _ in found], [len(keys) for _, keys, _ in found])
        keys, counts = (np.concatenate([x[i] for x in found]) for i in (1, 2))
        return pa.RecordBatch.from_arrays([pa.array(kinds), pa.array(keys.view(np.int64)), pa.array(counts)], ["word", "key", "n"])

    return run


def _table(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    table = rows.select("key", "n").toArrow()
    return table["key"].to_numpy().view(np.uint64), table["n"].to_numpy()


def _score(trie, words, begun: set[int] | None, order: int) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """Sums per text over one block of the model: contexts whose last byte is in ``begun``, and the block's words."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [lowered(t) for t in batch["body"].to_pylist()]
        stream, starts = _stream(texts, order)
        score = np.zeros(len(texts))
        for start, keys in _grams(stream, order):
            wanted = _is_symbol(keys)
            if begun is not None:
                wanted &= np.isin(keys >> np.uint64(8) & np.uint64(255), list(begun))
            logs = np.zeros(len(keys))
            logs[wanted] = trie.value.logs(keys[wanted])
            text = np.searchsorted(starts, start, "right") - 1
            later = starts[text + 1 :]
            cuts = np.concatenate([[0], later[later < start + len(keys)] - start])
            score[text : text + len(cuts)] += np.add.reduceat(logs, cuts)
        hashes, offsets = hash_words(texts)
        rows = words.value.find(hashes)
        logs = np.where(rows >= 0, np.log10(words.value.values[0][rows].astype(float) + SMOOTH), 0) if len(words.value.keys) else np.zeros(len(rows))
        known, total = (np.concatenate([[0], np.cumsum(x)])[offsets] for x in (rows >= 0, logs))
        return pa.RecordBatch.from_arrays(
            [batch["id"], batch["learned"], pa.array(np.diff(offsets)), pa.array(np.diff(known)), pa.array(np.diff(total)), pa.array(score)],
            ["id", "learned", "words", "known", "logs", "score"],
        )

    return run


def score_texts(
    docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", order: int = ORDER
) -> DataFrame:
    """Score whole texts with models of the rows where ``learn`` is true.

    A text is its lower-cased words (A-Z) and an end. Returns one row per row
    of ``docs``: the id, ``learned``, ``n_tokens`` (words and the end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (smoothed word frequencies) and ``score`` (context trie), both log10.
    Null texts are empty; rows where ``learn`` is null are not learned from.
    Other columns are ignored.

    Counts cover all training texts. Models of more than BLOCK_ROWS rows are
    broadcast in blocks, with one scan of a saved copy per block and partial
    sums that are added by row.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"), F.coalesce(learn, F.lit(False)).alias("learned"))
    counts = pinned(
        map_batches(texts.where("learned"), _count(order), "word boolean, key long, n long").groupBy("word", "key").agg(F.sum("n").alias("n"))
    )
    grams, words = counts.where("not word"), counts.where("word")
    n_words, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    last_byte = F.shiftrightunsigned("key", 8).bitwiseAND(F.lit(255))
    first = grams.groupBy(F.col("key").bitwiseAND(F.lit(255)).alias("key")).agg(F.sum("n").alias("n")).orderBy("key")
    first_keys, first_counts = _table(first)
    ends = int(first_counts[first_keys == END].sum())
    blocks: list[list[int]] = [[]]
    held = 0
    for byte, size in grams.groupBy(last_byte.alias("byte")).count().orderBy("byte").collect():
        if held + size > BLOCK_ROWS and blocks[-1]:
            blocks.append([])
            held = 0
        blocks[-1].append(byte)
        held += size
    # Bytes that no training text has before a symbol go to the first pass.
    unseen = set(range(256)).difference(*blocks)
    word_blocks = kinds // BLOCK_ROWS + 1
    n_passes = max(len(blocks), word_blocks)
    if n_passes > 1:
        texts = numbered(texts)
    sums_schema = f"id {texts.schema['id'].dataType.simpleString()}, learned boolean, words long, known long, logs double, score double"
    passes = []
    for i in range(n_passes):
        block = blocks[i] if i < len(blocks) else []
        part = grams if len(blocks) == 1 and i == 0 else grams.where(last_byte.isin(block) if block else F.lit(False))
        trie = ContextTrie(*_table(part), first_keys, first_counts, order)
        found = Lookup(*_table(words.where(F.pmod("key", F.lit(word_blocks)) == i)))
        shared = spark.sparkContext.broadcast(trie), spark.sparkContext.broadcast(found)
        begun = None if len(blocks) == 1 and i == 0 else set(block) | (unseen if i == 0 else set())
        passes.append(map_batches(texts, _score(*shared, begun, order), sums_schema))
    sums = passes[0]
    if len(passes) > 1:
        for other in passes[1:]:
            sums = sums.union(other)
        sums = sums.groupBy("id", "learned").agg(F.max("words").alias("words"), *[F.sum(c).alias(c) for c in ("known", "logs", "score")])
        sums = sums.withColumn("id", F.col("id.id"))
    train_tokens = n_words + ends
    vocabulary = kinds + (ends > 0)
    per_token = float(np.log10(train_tokens + SMOOTH * (vocabulary + 1)))
    end_log = float(np.log10(ends + SMOOTH))
    return sums.select(
        F.col("id").alias(id_col),
        "learned",
        (F.col("words") + 1).alias("n_tokens"),
        (F.col("known") + int(ends > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + (F.col("words") - F.col("known")) * float(np.log10(SMOOTH)) + end_log - (F.col("words") + 1) * per_token).alias("base_score"),
        "score",
    )
