"""Recall and exactness of the graph search against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from postlens.llm import neighbours
from tests.conftest import sf_dir


def nearest_by_hand(rows, query_id, query, k):
    found = sorted((math.dist(query, v), i) for i, v in rows if i != query_id)
    return [(i, d) for d, i in found[:k]]


def frame(spark, rows):
    return spark.createDataFrame([(*r, 1, "x") for r in rows],
                                 "vec_id long, embedding array<float>, shard int, ids string")


def test_small_tables_are_searched_exactly(spark):
    draw = np.random.default_rng(2)
    rows = [(k, draw.integers(0, 3, 3).astype(float).tolist()) for k in range(200)]
    usable = [(i, v) for i, v in rows if any(v)]
    odd = [(300, None), (301, [0.0, 0.0, 0.0]), (302, [1.0, None, 1.0]),
           (303, [1.0, math.nan, 1.0]), (304, [1.0, math.inf, 1.0]), (305, []), (306, [1.0, 2.0]),
           usable[0]]
    vectors = frame(spark, rows + odd)
    got = {}
    found = neighbours.nearest(vectors, vectors.filter("vec_id % 10 = 0 or vec_id > 290"),
                               shard_rows=10)
    for r in sorted(found.collect()):
        got.setdefault(r.query_id, []).append((r.vec_id, pytest.approx(r.score)))
        assert r.rank == len(got[r.query_id])
    assert got == {i: nearest_by_hand(usable, i, v, 10) for i, v in usable if i % 10 == 0}


def test_recall_on_the_embeddings_table(spark):
    table = spark.read.parquet(f"{sf_dir('sf0.01')}/embeddings.parquet")
    rows = [(r.vec_id, r.embedding) for r in table.collect() if r.embedding is not None]
    vectors = dict(rows)
    hits = total = 0
    found = {}
    for r in neighbours.embedding_neighbours(spark, sf_dir("sf0.01")).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    for query_id, ids in found.items():
        expected = {i for i, _ in nearest_by_hand(rows, query_id, vectors[query_id], 10)}
        hits, total = hits + len(ids & expected), total + len(expected)
    assert total and hits >= 0.95 * total


def test_recall_of_a_larger_graph():
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(20, 16))[draw.integers(0, 20, 1500)]
               + 0.1 * draw.normal(size=(1500, 16))).astype(np.float32)
    graph = neighbours.build_graph(vectors)
    seen, mark, hits = np.zeros(1500, np.int64), 0, 0
    for k in range(0, 1500, 30):
        found, mark = graph.search(vectors[k], neighbours.SEARCH_WIDTH, seen, mark)
        order = np.argsort(((vectors - vectors[k]) ** 2).sum(axis=1))[:10]
        hits += len(set(found[:10]) & set(order.tolist()))
    assert hits >= 0.95 * 500


def test_empty_table(spark):
    empty = frame(spark, [])
    assert neighbours.nearest(empty, empty).count() == 0
