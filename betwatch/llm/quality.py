"""Quality scores by nearest-neighbour voting in a latent-semantic space.

Texts are counted by runs of three character shapes (letters by case, digits,
white space, each kind of sign), which tell prose from tables, shouting and
debris in any language. A truncated SVD of a labelled sample gives the space;
every text is compared with all labelled vectors and their votes are weighted
by cosine similarity.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from betwatch.llm.text import encoded, map_batches

SHAPES = 16
TERMS = SHAPES**3
DIMENSIONS = 48
NEIGHBOURS = 15
#: Most labelled texts to learn from.
SAMPLE = 4_000
#: Sample texts in which a run of shapes must occur to count.
LEAST_TEXTS = 3
TEXTS_AT_ONCE = 256
PIECE = 1 << 20


def _shape_table() -> np.ndarray:
    """Shape number of each byte; signs beyond the named ones share one."""
    shapes = np.full(256, 15, np.uint16)
    for i, group in enumerate(("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r", "\n", ".", ",", "!?", "|", "*", "#$%&", "<>{}[]()", "/\\:;=_@~^+", "-'\"`")):
        shapes[list(group.encode())] = i
    shapes[128:] = 0  # letters beyond ASCII, mostly in lower case
    return shapes


SHAPE = _shape_table()


def shape_counts(texts: list[str | None]) -> np.ndarray:
    """How often each run of three shapes occurs in each text (damped, of unit length)."""
    counts = np.zeros((len(texts), TERMS), np.float32)
    for i, text in enumerate(texts):
        data = encoded(text)
        for start in range(0, len(data), PIECE):
            shapes = SHAPE[np.frombuffer(data[start : start + PIECE + 2], np.uint8)]
            runs = (shapes[:-2] * SHAPES + shapes[1:-1]) * SHAPES + shapes[2:]
            counts[i] += np.bincount(runs, minlength=TERMS)
    return _unit(np.sqrt(counts))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def latent_space(rows: np.ndarray, dimensions: int = DIMENSIONS) -> np.ndarray:
    """The leading right singular vectors of the weighted sample, as a projection."""
    texts = (rows > 0).sum(axis=0)
    used = np.flatnonzero(texts >= LEAST_TEXTS)
    weights = (np.log((1 + len(rows)) / (1 + texts[used])) + 0.1).astype(np.float32)
    weighted = rows[:, used] * weights
    _, vectors = np.linalg.eigh(weighted.T @ weighted)
    space = np.zeros((rows.shape[1], min(dimensions, len(used))), np.float32)
    space[used] = weights[:, None] * vectors[:, ::-1][:, :dimensions]
    return space


def vote(points: np.ndarray, known: np.ndarray, labels: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
    """Label share of the nearest labelled points, weighted by cosine similarity."""
    if not len(known):
        return np.full(len(points), 0.5)
    near = points @ known.T
    count = min(neighbours, len(known))
    nearest = np.argpartition(-near, count - 1, axis=1)[:, :count]
    weights = np.maximum(np.take_along_axis(near, nearest, axis=1), 1e-6) ** 4
    return (weights * labels[nearest]).sum(axis=1) / weights.sum(axis=1)


def _score(model) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        projection, known, labels = model.value
        texts = batch["body"].to_pylist()
        scores = [
            vote(_unit(shape_counts(texts[i : i + TEXTS_AT_ONCE]) @ projection), known, labels)
            for i in range(0, len(texts), TEXTS_AT_ONCE)
        ]
        return pa.RecordBatch.from_arrays([batch["id"], pa.array(np.concatenate(scores).astype(float))], ["id", "score"])

    return run


def _points(batch: pa.RecordBatch) -> pa.RecordBatch:
    rows = shape_counts(batch["body"].to_pylist()).astype(np.float16)
    return pa.RecordBatch.from_arrays([batch["label"], pa.array([r.tobytes() for r in rows], pa.binary())], ["label", "counts"])


def quality_scores(
    docs: DataFrame, labels: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> DataFrame:
    """Probability that each text is of good quality.

    ``labels`` has one row per labelled id. At most SAMPLE labelled rows where
    ``learn`` (an expression over the id) is true are learned from, chosen by
    a hash of the id. Returns the id and ``score`` per row of ``docs``. Null
    texts are empty; null labels and other columns are ignored; without any
    label every score is 0.5.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"), learn.alias("learn"))
    known = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    sample = texts.where("learn").select("id").distinct().join(known, "id").orderBy(F.xxhash64("id")).limit(SAMPLE)
    rows = map_batches(texts.join(F.broadcast(sample), "id").select("label", "body"), _points, "label int, counts binary").toArrow()
    if rows.num_rows:
        counts = np.stack([np.frombuffer(x.as_buffer(), np.float16) for x in rows["counts"]]).astype(np.float32)
        projection = latent_space(counts)
        model = projection, _unit(counts @ projection), rows["label"].to_numpy().astype(np.float32)
    else:
        model = np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0, np.float32)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_batches(texts.select("id", "body"), _score(shared), "id long, score double").withColumnRenamed("id", id_col)
