"""Clusters and ranked search against brute force. All vectors and texts are made up for these tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from betwatch.llm import jobs, lexical_search
from betwatch.llm.clustering import centroid_clusters
from betwatch.llm.lexical_search import ranked_search


def k_means(vectors: list[tuple[int, list[float]]], clusters: int, rounds: int) -> tuple[dict, list]:
    points = [(i, [math.floor(1024 * x) for x in v]) for i, v in vectors]
    first = sorted(points, key=lambda p: hashlib.sha256(f"3:{p[0]}".encode()).hexdigest())
    centroids = [p for _, p in first[:clusters]]

    def nearest(point):
        return min((sum((a - b) ** 2 for a, b in zip(point, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for _, point in points:
            groups[nearest(point)[1]].append(point)
        centroids = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centroids)]
    return {i: nearest(p)[::-1] for i, p in points}, centroids


@pytest.mark.parametrize("spread", [0.05, 0.4])
def test_clusters_equal_brute_force(spark, spread):
    chance = np.random.default_rng(4)
    centres = chance.normal(0, 0.3, (5, 6))
    vectors = [(i, (centres[i % 5] + chance.normal(0, spread, 6)).tolist()) for i in range(300)]
    vectors += [(i, [0.25] * 6) for i in range(300, 340)] + [(900, [5000.0] * 6)]
    odd = [(400, None), (401, []), (402, [0.1] * 5), (403, [0.1] * 5 + [None]), (404, [math.nan] * 6), (405, [math.inf] * 6)]
    rows = spark.createDataFrame([(i, v, "x") for i, v in vectors + odd], "vec_id long, embedding array<double>, cluster string")
    found = centroid_clusters(rows.repartition(5), width=6).collect()
    expected, centroids = k_means(vectors, 8, 10)
    assert {r.vec_id: (r.cluster, r.distance) for r in found} == expected
    assert all(r.centroid == centroids[r.cluster] for r in found)


def test_clusters_of_few_repeated_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert centroid_clusters(spark.createDataFrame([], schema), width=2).collect() == []
    twice = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [3.0, 4.0])], schema)
    assert sorted(r.distance for r in centroid_clusters(twice, width=2).collect()) == [0, 0, 0]


def test_cluster_report_of_embeddings(spark, sf0001):
    vectors = [
        (r.vec_id, r.embedding) for r in jobs.table(spark, sf0001, "embeddings").collect()
        if r.embedding and len(r.embedding) == 64 and all(x is not None and math.isfinite(x) for x in r.embedding)
    ]
    expected, centroids = k_means(vectors, 8, 10)
    within = Counter()
    for cluster, distance in expected.values():
        within[cluster] += distance
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    rows = jobs.vector_clusters(spark, sf0001).collect()
    assert {tuple(r) for r in rows} == {
        (i, c, d, within[c], sum(within.values()), digests[c]) for i, (c, d) in expected.items()
    }


def ranked(docs: list[tuple], queries: list[tuple], best: int) -> list[tuple]:
    def words(text):
        lower = (text or "").encode().translate(bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256)))
        return re.findall(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)

    bags = [(i, Counter(words(t))) for i, t in docs]
    held = Counter(word for _, bag in bags for word in bag)
    n, length = sum(1 for _, bag in bags if bag), sum(sum(bag.values()) for _, bag in bags)
    out = []
    for item, text in queries:
        scores = []
        for i, bag in bags:
            m = 50 + 50 * sum(bag.values()) * n // max(1, length)
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * held[w] + 1))) * (1_000_000_000 * bag[w] // (1000 * bag[w] + 20 * m))
                for w in set(words(text)) if w in bag
            )
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:best], 1)]
    return sorted(out)


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "TREE_DOCS", 64)
    monkeypatch.setattr(lexical_search, "FAN", 3)
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 700)
    chance = random.Random(8)
    words = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(150)]
    text = lambda n: chance.choice([" ", "-", "\n"]).join(words[int(150 * chance.random() ** 2)] for _ in range(n))
    docs = [(i, text(chance.randint(1, 60))) for i in range(500)]
    docs += [(i, docs[3][1]) for i in range(500, 600)] + [(600, None), (601, ""), (602, "?!"), (603, "w1 " * 20_000)]
    queries = [(i, text(chance.randint(1, 12))) for i in range(40)] + [(40, None), (41, "…"), (42, "unheard"), (43, docs[3][1])]
    rows = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int").repartition(7)
    found = ranked_search(rows, spark.createDataFrame(queries, "item_id long, text string"), best=9)
    assert sorted(map(tuple, found.collect())) == ranked(docs, queries, 9)


def test_search_of_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search(docs, items).collect() == []
    assert ranked_search(items.toDF("doc_id", "text"), docs.toDF("item_id", "text")).collect() == []


def test_search_of_benchmark_items(spark, sf0001):
    docs, items = (jobs.table(spark, sf0001, name) for name in ("documents", "benchmark"))
    expected = ranked([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()], 50)
    assert sorted(map(tuple, jobs.benchmark_search(spark, sf0001).collect())) == expected
