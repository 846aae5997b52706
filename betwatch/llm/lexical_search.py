"""Exact ranked search of many queries at once by a dual-tree traversal.

Documents and queries are vectors over the queries' terms: a document holds
each term's saturated frequency, a query its terms' weights, and their product
is the score. Queries form one tree and each batch of documents another; every
node holds the greatest value of each term below it. The product of two nodes
bounds all scores between them, so a pair of nodes is dropped once it cannot
reach the weakest of the best scores that its queries already have.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from betwatch.llm.text import LOWER, encoded, hash_words, map_batches, stored

#: Children of a node in both trees.
FAN = 16
#: Documents in one tree.
TREE_DOCS = 1024
#: Bytes of query texts that are searched in one scan of the documents.
QUERY_BYTES = 8 << 20
#: One in so many documents is searched first, to start all tasks with good scores to beat.
FIRST_SHARE = 16

TO_TERMS = bytes(b if b in LOWER[48:58] + LOWER[97:123] or b > 127 else 32 for b in LOWER)


def hash_terms(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ASCII letters, digits and other characters beyond ASCII, and where each text's begin."""
    return hash_words([encoded(t).translate(TO_TERMS) for t in texts])


def _frequencies(vocabulary: np.ndarray) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """Each document's number of terms, and which of the vocabulary it holds how often."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, offsets = hash_terms(batch["body"].to_pylist())
        owners = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
        places = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        known = vocabulary[places] == hashes
        keys, counts = np.unique(owners[known] * len(vocabulary) + places[known], return_counts=True)
        owners, terms = np.divmod(keys, len(vocabulary))
        ends = np.searchsorted(owners, np.arange(batch.num_rows + 1)).astype(np.int32)
        lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (terms, counts)]
        return pa.RecordBatch.from_arrays([batch["id"], pa.array(np.diff(offsets)), *lists], ["id", "n", "terms", "counts"])

    return run


class QueryTree:
    """Queries in the order of their heaviest terms; level 0 holds them, and each higher level groups ``fan`` nodes."""

    def __init__(self, queries: list[np.ndarray], weights: np.ndarray, fan: int = FAN):
        self.fan = fan
        self.order = sorted(range(len(queries)), key=lambda q: queries[q][weights[queries[q]].argmax()])
        self.levels = [[queries[q] for q in self.order]]
        while len(self.levels[-1]) > fan:
            below = self.levels[-1]
            self.levels.append([np.unique(np.concatenate(below[i : i + fan])) for i in range(0, len(below), fan)])


class Search:
    """The best documents of each query among all batches that one task has seen."""

    def __init__(self, tree: QueryTree, weights: np.ndarray, best: int, to_beat: np.ndarray):
        self.tree, self.weights, self.best = tree, weights.astype(np.float64), best
        self.to_beat = to_beat[tree.order]
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in tree.order]

    def add(self, ids: np.ndarray, docs: np.ndarray, terms: np.ndarray, values: np.ndarray) -> None:
        """Search documents ``ids``, of which ``docs[i]`` has ``values[i]`` for ``terms[i]``."""
        if not len(terms):
            return
        # Neighbours share their heaviest term, so that their maxima stay low.
        heavy = np.lexsort((values * self.weights[terms], docs))
        heavy = heavy[np.append(np.diff(docs[heavy]) > 0, True)]
        order = docs[heavy][np.argsort(terms[heavy], kind="stable")]
        place = np.zeros(len(ids), np.int64)
        place[order] = np.arange(len(order))
        self.ids = ids[order]
        self.rows = np.full(len(self.weights), -1)
        used = np.unique(terms)
        self.rows[used] = np.arange(len(used))
        leaves = np.zeros((len(used), len(order)), np.float32)  # values are whole and below 2**24
        leaves[self.rows[terms], place[docs]] = values
        self.levels = [leaves]
        fan = self.tree.fan
        while self.levels[-1].shape[1] > fan:
            self.levels.append(np.maximum.reduceat(self.levels[-1], np.arange(0, self.levels[-1].shape[1], fan), 1))
        top = len(self.tree.levels) - 1
        for node in range(len(self.tree.levels[top])):
            self._visit(top, node, len(self.levels) - 1, np.arange(self.levels[-1].shape[1]))

    def _visit(self, level: int, node: int, depth: int, docs: np.ndarray) -> None:
        """Compare a node of queries with nodes of documents, and those below it with what can still matter."""
        fan, terms = self.tree.fan, self.tree.levels[level][node]
        rows = self.rows[terms]
        held = rows >= 0
        bounds = self.weights[terms[held]] @ self.levels[depth][np.ix_(rows[held], docs)].astype(np.float64)
        size = fan**level
        near = bounds >= max(1, self.to_beat[node * size : (node + 1) * size].min())
        docs = docs[near]
        if not len(docs):
            return
        if level == depth == 0:
            self._keep(node, self.ids[docs], bounds[near].astype(np.int64))
            return
        if depth:
            docs = (docs[:, None] * fan + np.arange(fan)).ravel()
            docs = docs[docs < self.levels[depth - 1].shape[1]]
        below = range(node * fan, min((node + 1) * fan, len(self.tree.levels[level - 1]))) if level else [node]
        for child in below:
            self._visit(max(level - 1, 0), child, max(depth - 1, 0), docs)

    def _keep(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = (np.concatenate(x) for x in zip(self.found[query], (ids, scores)))
        first = np.lexsort((ids, -scores))[: self.best]
        self.found[query] = ids[first], scores[first]
        if len(first) == self.best:
            self.to_beat[query] = max(self.to_beat[query], scores[first[-1]])

    def results(self) -> pa.RecordBatch:
        queries = np.repeat(self.tree.order, [len(ids) for ids, _ in self.found])
        columns = [queries.astype(np.int32), *(np.concatenate(x) for x in zip(*self.found))]
        return pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["query", "id", "score"])


def _trees(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Ids, and the documents, terms and values of their entries, for ``size`` documents at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            part = batch.slice(start, size)
            sizes = np.diff(part["terms"].offsets.to_numpy())
            docs = np.repeat(np.arange(part.num_rows), sizes)
            counts = part["counts"].flatten().to_numpy().astype(np.int64)
            values = 1_000_000_000 * counts // (1000 * counts + 20 * part["m"].to_numpy()[docs])
            yield part["id"].to_numpy(), docs, part["terms"].flatten().to_numpy(), values


def _best(docs: DataFrame, tree: QueryTree, weights: np.ndarray, best: int, to_beat: np.ndarray) -> DataFrame:
    """The ``best`` documents of each query, ranked; each task sends no more than that."""
    size = TREE_DOCS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(tree, weights, best, to_beat)
        for part in _trees(batches, size):
            search.add(*part)
        yield search.results()

    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return docs.mapInArrow(run, "query int, id long, score long").withColumn("rank", rank).where(F.col("rank") <= best)


def _search_block(texts: DataFrame, queries: list[tuple], best: int) -> DataFrame | None:
    hashes, offsets = hash_terms([text for _, text in queries])
    vocabulary = np.unique(hashes)
    if not len(vocabulary):
        return None
    terms = [np.unique(np.searchsorted(vocabulary, hashes[a:b])) for a, b in zip(offsets[:-1], offsets[1:])]
    named = [(query[0], t) for query, t in zip(queries, terms) if len(t)]
    docs = stored(map_batches(texts, _frequencies(vocabulary), "id long, n long, terms array<int>, counts array<int>"), "search")

    total = docs.agg(F.count_if(F.col("n") > 0).alias("docs"), F.sum("n").alias("terms")).first()
    if not total["terms"]:
        return None
    weights = np.full(len(vocabulary), math.floor(1000 * math.log(2 * total["docs"] + 2)))
    for row in docs.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[row["term"]] = math.floor(1000 * math.log((2 * total["docs"] + 2) / (2 * row["count"] + 1)))

    length = F.expr(f"50 + cast(50 * n as decimal(38, 0)) * {total['docs']} div {total['terms']}")
    docs = docs.where("id is not null and size(terms) > 0").select("id", length.alias("m"), "terms", "counts")
    tree = QueryTree([t for _, t in named], weights, FAN)
    to_beat = np.zeros(len(named), np.int64)
    first = _best(docs.where(F.pmod(F.xxhash64("id"), F.lit(FIRST_SHARE)) == 0), tree, weights, best, to_beat)
    for row in first.where(F.col("rank") == best).collect():
        to_beat[row["query"]] = row["score"]
    found = _best(docs, tree, weights, best, to_beat)
    names = texts.sparkSession.createDataFrame([(i, name) for i, (name, _) in enumerate(named)], "query int, name long")
    return found.join(F.broadcast(names), "query").select("name", "rank", "id", "score")


def ranked_search(
    docs: DataFrame, queries: DataFrame, best: int = 50, id_col: str = "doc_id", text_col: str = "text", query_id: str = "item_id", query_col: str = "text"
) -> DataFrame:
    """The ``best`` documents for each query, by weighted and saturated term frequencies.

    Returns one row per query and document with a score above 0: the query's
    id, ``rank`` (from 1; equal scores by ascending document id), the
    document's id and ``score``. Queries or documents without terms (null or
    empty texts) match nothing; a document without an id counts in the
    statistics but is not returned; repeated documents are ranked each, and
    repeated queries answered each. Other columns are ignored.

    Queries pass through the driver in blocks of QUERY_BYTES, each with a scan
    of the documents. Scores are exact: every number is whole and below 2**53.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    results, block, size = [], [], 0
    for row in queries.select(query_id, query_col).toLocalIterator():
        block.append(tuple(row))
        size += len(row[1] or "")
        if size >= QUERY_BYTES:
            results.append(_search_block(texts, block, best))
            block, size = [], 0
    results.append(_search_block(texts, block, best))
    found = docs.sparkSession.createDataFrame([], "name long, rank int, id long, score long")
    for result in results:
        found = found.union(result) if result else found
    return found.toDF(query_id, "rank", id_col, "score")
