"""Near duplicates by MinHash with tensored banding.

A document gets a few small collections of MinHash values. Every pair of
collections forms one table key, so 14 collections of 2 values serve 91 tables
of 4 values at the cost of 28 hashes instead of 364. Two documents of Jaccard
similarity 0.8 miss each other in all tables with a probability of 1.5e-5, and
every candidate is verified on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from betwatch.llm.components import connected_components
from betwatch.llm.text import hash_words, join_keys, lowered, map_batches, mixed, pinned

COLLECTIONS = 14
COLLECTION_SIZE = 2
#: Turns in which a bucket's members are compared with one of them, before the rest is joined exactly.
STAR_TURNS = 2
_seeds = np.random.default_rng(11).integers(1, 1 << 63, (2, COLLECTIONS * COLLECTION_SIZE), dtype=np.uint64)
#: Buckets with their hubs that may be broadcast; a row is about 100 bytes.
BROADCAST_HUBS = 200_000
#: 64-bit words of the parity sketch that bounds how much two sets differ.
PARITY_WORDS = 16
STEP = np.uint64(0x9E3779B97F4A7C15)
#: One table key for each pair of collections.
TABLE_KEYS = (
    f"flatten(transform(sequence(0, {COLLECTIONS - 2}), i -> transform(sequence(i + 1, {COLLECTIONS - 1}),"
    " j -> xxhash64(i, j, codes[i], codes[j]))))"
)


def shingle_sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    hashes, offsets = hash_words([lowered(t) for t in texts])
    runs = hashes.copy()
    for i in range(1, min(width, len(hashes))):
        runs[:-i] = mixed(runs[:-i] * STEP + hashes[i:])
    sets = []
    for start, end in zip(offsets[:-1], offsets[1:]):
        if end - start >= width:
            sets.append(np.unique(runs[start : end - width + 1]))
        elif end > start:
            whole = hashes[start : start + 1]
            for i in range(start + 1, end):
                whole = mixed(whole * STEP + hashes[i : i + 1])
            sets.append(whole)
        else:
            sets.append(hashes[:0])
    return sets


def _sketch(width: int) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """Set size, digest of the set and the hashed collections of each text."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(batch["body"].to_pylist(), width)
        sizes = np.array([len(s) for s in sets])
        full = np.flatnonzero(sizes)
        codes = np.zeros((len(sets), COLLECTIONS), np.uint64)
        if len(full):
            shingles = np.concatenate([sets[i] for i in full])
            starts = np.cumsum(sizes[full]) - sizes[full]
            for c in range(COLLECTIONS):
                code = np.zeros(len(full), np.uint64)
                for j in range(c * COLLECTION_SIZE, (c + 1) * COLLECTION_SIZE):
                    low = np.minimum.reduceat((shingles ^ _seeds[0, j]) * (_seeds[1, j] | np.uint64(1)), starts)
                    code = mixed(code * STEP + low)
                codes[full, c] = code
        digests = [_digest(s) if len(s) else None for s in sets]
        lists = pa.ListArray.from_arrays(
            np.arange(0, codes.size + 1, COLLECTIONS, dtype=np.int32), pa.array(codes.ravel().view(np.int64))
        )
        parities = np.concatenate([_parity(s) for s in sets])
        bits = pa.ListArray.from_arrays(np.arange(0, len(parities) + 1, PARITY_WORDS, dtype=np.int32), pa.array(parities))
        return pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(sizes), pa.array(digests, pa.binary()), lists, bits],
            ["id", "n", "digest", "codes", "parity"],
        )

    return run


def _digest(shingles: np.ndarray) -> bytes:
    """128 bits that equal sets share."""
    return np.array([mixed(shingles).sum(), mixed(shingles ^ STEP).sum()], np.uint64).tobytes()


def _parity(shingles: np.ndarray) -> np.ndarray:
    """Each shingle flips one bit, so two sketches differ in no more bits than the sets in elements."""
    flips = np.bincount(shingles & np.uint64(64 * PARITY_WORDS - 1), minlength=64 * PARITY_WORDS)
    return np.packbits(flips.astype(np.uint8) & 1).view(np.int64)


def _sets(width: int) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [s.tobytes() for s in shingle_sets(batch["body"].to_pylist(), width)]
        return pa.RecordBatch.from_arrays([batch["id"], pa.array(sets, pa.large_binary())], ["id", "shingles"])

    return run


def _rows(width: int) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """One row per document and shingle."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(batch["body"].to_pylist(), width)
        ids = np.repeat(batch["id"].to_numpy(), [len(s) for s in sets])
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.concatenate(sets).view(np.int64))], ["id", "shingle"])

    return run


def _verify(percent: int) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """Keep the pairs whose full sets reach the similarity."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        keep = []
        for x, y in zip(batch["x"], batch["y"]):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            both = np.concatenate([x, y])
            both.sort()
            common = int((both[1:] == both[:-1]).sum())
            keep.append(100 * common >= percent * (len(both) - common))
        return batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _verified(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links among candidate ``pairs`` (a, b), on the full shingle sets."""
    pairs = pinned(pairs)
    ids = pinned(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    sets = map_batches(join_keys(texts, ids, "id"), _sets(width), "id long, shingles binary")
    left, right = sets.toDF("a", "x"), sets.toDF("b", "y")
    return map_batches(pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y"), _verify(percent), "a long, b long")


def _bucket_members(nodes: DataFrame, buckets: DataFrame, components: DataFrame | None) -> DataFrame:
    """Nodes in each of the ``buckets`` (saved), with their component so far; table keys are made anew from the codes."""
    component = F.coalesce("component", "id") if components else F.col("id")
    nodes = nodes.join(components, "id", "left") if components else nodes
    keys = nodes.select("id", "n", component.alias("component"), F.explode(F.expr(TABLE_KEYS)).alias("key"))
    return join_keys(keys, buckets.select("key"), "key")


def _open_buckets(members: DataFrame, turn: int) -> DataFrame:
    """Buckets that still hold more than one component, each with its first member in an order of this turn."""
    rank = F.xxhash64("id", F.lit(turn)) if turn else F.col("id")
    first = F.min(F.struct(rank.alias("rank"), "id", "n", "component")).alias("hub")
    buckets = members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), first)
    return pinned(buckets.where("low != high").select("key", "hub"))


def _with_hubs(members: DataFrame, buckets: DataFrame, percent: int) -> DataFrame:
    """Each bucket's first member with those of other components."""
    return _similar_sizes(
        join_keys(members, buckets, "key", "inner", BROADCAST_HUBS)
        .where("component != hub.component")
        .select("id", "n", F.col("hub.id").alias("other"), F.col("hub.n").alias("n_other")),
        percent,
    )


def _by_rare_shingles(members: DataFrame, nodes: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Every pair of members of different components that can be similar.

    Two sets of the wanted similarity share one of their rarest shingles: of
    ``n``, the first ``n - ceil(n * percent / 100) + 1`` by ascending
    frequency. Widespread passages are frequent and so make no pairs. The
    parity sketches rule out most pairs that are only nearly similar.
    """
    open_sets = pinned(members.select("id", "n", "component").distinct())
    shingles = map_batches(join_keys(texts, open_sets.select("id"), "id"), _rows(width), "id long, shingle long")
    # A shingle of one set makes no pair, but comes before the shared ones in the set's order.
    shared = pinned(shingles.groupBy("shingle").agg(F.count("*").alias("rows")).where("rows > 1"))
    shared_before = F.row_number().over(Window.partitionBy("id").orderBy("rows", "shingle"))
    own = F.col("n") - F.count("*").over(Window.partitionBy("id"))
    first = (
        join_keys(shingles, shared, "shingle", "inner")
        .join(open_sets, "id")
        .withColumn("rank", own + shared_before)
        .where(f"rank <= n - ceil(n * {percent} / 100) + 1")
        .select(F.col("shingle").alias("key"), "id", "n", "component")
    )
    first = pinned(first)
    first = pinned(join_keys(first, _open_buckets(first, 0).select("key"), "key").join(nodes.select("id", "parity"), "id"))
    others = first.toDF(*[f"{c}_other" if c != "key" else c for c in first.columns])
    differing = " + ".join(f"bit_count(parity[{i}] ^ parity_other[{i}])" for i in range(PARITY_WORDS))
    pairs = first.join(others, "key").where(
        f"component < component_other and {100 + percent} * ({differing}) <= {100 - percent} * (n + n_other)"
    )
    return _similar_sizes(pairs.withColumnRenamed("id_other", "other"), percent)


def _similar_sizes(pairs: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs whose set sizes allow the similarity."""
    return (
        pairs.where(f"100 * least(n, n_other) >= {percent} * greatest(n, n_other)")
        .select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b"))
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """Link texts whose sets of ``width``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100.

    Returns one row per input row: the id, ``n_shingles``, ``component_id``
    (smallest id reachable over links) and ``kept`` (it is its own
    component's smallest). Texts without words are linked with nothing. Rows
    without an id are linked only with equal sets; other columns are ignored.

    Equal sets are one node. In each table bucket all nodes are first compared
    with one of them, twice over, which keeps large groups linear. Nodes in
    buckets that still hold several components are then joined exactly on
    their rarest shingles.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    sketches = pinned(map_batches(texts, _sketch(width), "id long, n long, digest binary, codes array<long>, parity array<long>"))
    nodes = pinned(
        sketches.where("n > 0")
        .groupBy("digest")
        .agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("codes").alias("codes"), F.first("parity").alias("parity"), F.count("*").alias("copies"))
        .where("id is not null")
    )
    # Below 4 shingles no different set is similar enough to link at 0.8.
    smallest = percent // (100 - percent) if percent < 100 else 1 << 62
    candidates = nodes.where(F.col("n") >= smallest).select("id", "n", "codes")
    keys = candidates.select(F.explode(F.expr(TABLE_KEYS)).alias("key"))
    buckets = pinned(keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1").select("key"))
    links, found = docs.sparkSession.createDataFrame([], "a long, b long"), None
    for turn in range(STAR_TURNS + 1):
        buckets = _open_buckets(_bucket_members(candidates, buckets, found), turn)
        members = _bucket_members(candidates, buckets, found)
        pairs = _with_hubs(members, buckets, percent) if turn < STAR_TURNS else _by_rare_shingles(members, nodes, texts, width, percent)
        links = pinned(links.union(_verified(pairs, texts, width, percent)))
        found = connected_components(links)

    groups = pinned(
        nodes.join(found, "id", "left")
        .select("digest", F.coalesce("component", "id").alias("component"), "id", "copies")
        .where("copies > 1 or component != id").select("digest", "component")
    )
    component = F.coalesce("component", "id")
    return join_keys(sketches.select("id", "n", "digest"), groups, "digest", "left").select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )
