"""Exact k-means over vectors approximated by a few bits per dimension (a VA-file).

Every vector is saved with the number of its cell in each dimension. For a
round, a table gives the least and greatest share that each cell can have in
the distance to each centroid. The sums over all dimensions bound a vector's
distance to every centroid, and the full vector is decoded only where the
bounds of the nearest centroids overlap. A round needs no shuffle of vectors:
tasks report how the sums of the centroids change, and only vectors that move
change them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from betwatch.llm.text import map_batches, stored

BITS = 6
#: Vectors, lowest rank first, whose range the cells of a dimension divide evenly.
RANGE_SAMPLE = 2000
#: Larger components count as this, so that sums of 64 squares stay within 64 bits.
LIMIT = 1 << 24


def _edges(sample: np.ndarray) -> np.ndarray:
    """Lowest value of all cells but the first, by dimension; the outer cells have no end."""
    low, high = sample.min(0), sample.max(0)
    margin = (high - low) // 8 + 1
    return np.linspace(low - margin, high + margin, (1 << BITS) - 1).astype(np.int64)


def _cells(edges: np.ndarray) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """Add the cell numbers of each vector, a byte per dimension."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = _matrix(batch["values"], edges.shape[1])
        cells = np.stack([np.searchsorted(e, v, "right") for e, v in zip(edges.T, values.T)], 1).astype(np.uint8)
        return pa.RecordBatch.from_arrays(
            [batch["id"], pa.array([c.tobytes() for c in cells], pa.binary()), batch["values"]], ["id", "cells", "values"]
        )

    return run


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _nearest_by_cells(cells: np.ndarray, edges: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The nearest centroid of each vector as far as its cells tell; -1 where several can be.

    Compared are distances less that to the centroids' mean, which grow or
    fall evenly within a cell and so have tighter bounds.
    """
    ends = np.full((1, edges.shape[1]), LIMIT)
    middle = centroids.mean(0).astype(np.int64)
    at_ends = [
        (centroids - middle) * (centroids + middle - 2 * end[:, None])
        for end in (np.concatenate([-ends, edges]), np.concatenate([edges - 1, ends]))
    ]
    shares = np.concatenate([np.minimum(*at_ends), np.maximum(*at_ends)], 1)
    bounds = np.zeros((len(cells), shares.shape[1]), np.int64)
    for d in range(edges.shape[1]):
        bounds += shares[:, :, d][cells[:, d]]
    least, most = np.split(bounds, 2, axis=1)
    possible = least <= most.min(1, keepdims=True)
    return np.where(possible.sum(1) == 1, possible.argmax(1), -1)


def _distances(values: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.stack([np.square(values - c).sum(1) for c in centroids], 1)


def _changes(edges: np.ndarray, before: np.ndarray | None, after: np.ndarray) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """How a batch changes the size and sums of each cluster when the centroids ``before`` become ``after``."""
    width = edges.shape[1]

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        if before is None:
            values = _matrix(batch["values"], width).astype(np.int64)
            moves = [(_distances(values, after).argmin(1), 1)]
        else:
            cells = np.frombuffer(b"".join(batch["cells"].to_pylist()), np.uint8).reshape(-1, width)
            old, new = (_nearest_by_cells(cells, edges, c) for c in (before, after))
            unclear = pa.array(np.flatnonzero((old < 0) | (new < 0) | (old != new)))
            values = _matrix(batch["values"].take(unclear), width).astype(np.int64)
            old, new = (_distances(values, c).argmin(1) for c in (before, after))
            values, old, new = values[old != new], old[old != new], new[old != new]
            moves = [(old, -1), (new, 1)]
        change = np.zeros((len(after), width + 1), np.int64)
        for clusters, sign in moves:
            for c in range(len(after)):
                change[c, :width] += sign * values[clusters == c].sum(0)
                change[c, width] += sign * int((clusters == c).sum())
        cluster, part = np.nonzero(change)
        return pa.RecordBatch.from_arrays(
            [pa.array(cluster.astype(np.int32)), pa.array(part.astype(np.int32)), pa.array(change[cluster, part])],
            ["cluster", "part", "change"],
        )

    return run


def _assigned(edges: np.ndarray, centroids: np.ndarray) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        distances = _distances(_matrix(batch["values"], edges.shape[1]).astype(np.int64), centroids)
        return pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(distances.argmin(1).astype(np.int32)), pa.array(distances.min(1))],
            ["id", "cluster", "distance"],
        )

    return run


def centroid_clusters(
    vectors: DataFrame,
    clusters: int = 8,
    rounds: int = 10,
    seed: int = 3,
    width: int = 64,
    scale: int = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """K-means on the integers ``floor(scale * component)``, exact and repeatable.

    The first centroids are the vectors with the lowest SHA-256 of
    ``seed:id``. In each round every vector goes to its nearest centroid (the
    first of equally near ones), and each centroid becomes the rounded-down
    mean of its vectors; one without vectors stays. Returns one row per
    vector: the id, ``cluster``, the squared ``distance`` and its final
    ``centroid``.

    Vectors that are null, of another width, or hold a null or non-finite
    component are left out. Repeated rows count each; fewer vectors than
    ``clusters`` give as many clusters. A row without an id takes part with an
    empty one. Components beyond 2**24 / ``scale`` count as that. Other
    columns are ignored.
    """
    values = F.transform(
        vector_col, lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LIMIT))), F.lit(-float(LIMIT)))).cast("int")
    )
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    kept = vectors.where((F.size(vector_col) == width) & finite).select(F.col(id_col).alias("id"), values.alias("values"))
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    sample = np.array([r["values"] for r in kept.orderBy(rank, "values").limit(max(RANGE_SAMPLE, clusters)).collect()], np.int64)
    result = f"id {dict(kept.dtypes)['id']}, cluster int, distance long"
    if not len(sample):
        empty = kept.sparkSession.createDataFrame([], f"{result}, centroid array<int>")
        return empty.withColumnRenamed("id", id_col)

    edges, centroids = _edges(sample), sample[:clusters]
    index = stored(map_batches(kept, _cells(edges), f"id {dict(kept.dtypes)['id']}, cells binary, values array<int>"), "vectors")
    totals = np.zeros((len(centroids), width + 1), np.int64)
    before = None
    for _ in range(rounds):
        changes = map_batches(index, _changes(edges, before, centroids), "cluster int, part int, change long")
        for row in changes.groupBy("cluster", "part").agg(F.sum("change").alias("change")).collect():
            totals[row["cluster"], row["part"]] += row["change"]
        sizes = totals[:, width:]
        before, centroids = centroids, np.where(sizes > 0, totals[:, :width] // np.maximum(sizes, 1), centroids)
    found = map_batches(index, _assigned(edges, centroids), result)
    final = F.array(*[F.array(*map(F.lit, c)) for c in centroids.tolist()])
    return found.withColumn("centroid", final[F.col("cluster")]).withColumnRenamed("id", id_col)
