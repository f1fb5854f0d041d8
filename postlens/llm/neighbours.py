"""Nearest neighbours by a hierarchical navigable small-world graph per shard.

Different vectors are dealt into shards by their content.  Each shard's graph is built
in one task and stored as flat arrays: vectors, and per layer a fixed number of
neighbour slots for every node.  Queries search every shard's graph in blocks, and the
shards' candidates are merged by exact distance.

Defined results: vectors that are null or zero, or hold a null, a NaN or an infinity,
take no part.  Vectors of different length are not compared.  Equal vectors are one
node; ties go to the smaller ``vec_id``.  Rows that repeat a ``vec_id`` and vector count
once.  An empty table gives an empty result.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.sources.workspace import materialize

NEAREST = 10
SHARD_ROWS = 8192        # vectors in a graph, on average
QUERY_BLOCK = 4096       # queries that search a graph in one task
SLOTS = 16               # neighbours of a node in the upper layers, twice that in the lowest
BUILD_WIDTH = 80         # candidates kept while a node is linked
SEARCH_WIDTH = 96        # candidates kept while a query searches


@dataclass
class Graph:
    """Nodes by row; ``layers[l]`` has each node's neighbours in layer l, -1 where none."""

    vectors: np.ndarray
    layers: list[np.ndarray]
    entry: int

    def _search(self, query: np.ndarray, entries: list[tuple[float, int]], width: int,
                layer: int, seen: np.ndarray, mark: int) -> list[tuple[float, int]]:
        """The ``width`` nodes nearest ``query`` that a best-first walk from ``entries`` meets."""
        links = self.layers[layer]
        for _, node in entries:
            seen[node] = mark
        front = list(entries)
        heapq.heapify(front)
        best = [(-d, node) for d, node in entries]
        heapq.heapify(best)
        while front:
            distance, node = heapq.heappop(front)
            if distance > -best[0][0] and len(best) >= width:
                break
            near = links[node]
            near = near[near >= 0]
            near = near[seen[near] != mark]
            if not len(near):
                continue
            seen[near] = mark
            gap = self.vectors[near] - query
            for d, other in zip(np.einsum("ij,ij->i", gap, gap).tolist(), near.tolist()):
                if len(best) < width:
                    heapq.heappush(best, (-d, other))
                elif d < -best[0][0]:
                    heapq.heapreplace(best, (-d, other))
                else:
                    continue
                heapq.heappush(front, (d, other))
        return sorted((-d, node) for d, node in best)

    def descend(self, query: np.ndarray, to_layer: int, seen: np.ndarray,
                mark: int) -> tuple[list[tuple[float, int]], int]:
        """Walk greedily from the top layer down to just above ``to_layer``."""
        gap = self.vectors[self.entry] - query
        at = [(float(gap @ gap), self.entry)]
        for layer in range(len(self.layers) - 1, to_layer, -1):
            mark += 1
            at = self._search(query, at, 1, layer, seen, mark)
        return at, mark

    def search(self, query: np.ndarray, width: int, seen: np.ndarray,
               mark: int) -> tuple[list[int], int]:
        at, mark = self.descend(query, 0, seen, mark)
        found = self._search(query, at, width, 0, seen, mark + 1)
        return [node for _, node in found], mark + 1


def _spread(vectors: np.ndarray, found: list[tuple[float, int]], most: int) -> list[int]:
    """Of ``found``, nearest first, those nearer to the centre than to any one chosen."""
    nodes = [node for _, node in found]
    rows = vectors[nodes]
    norms = np.einsum("ij,ij->i", rows, rows)
    between = norms[:, None] + norms[None, :] - 2 * (rows @ rows.T)
    least = np.full(len(nodes), np.inf)
    chosen: list[int] = []
    for k, (distance, node) in enumerate(found):
        if distance < least[k]:
            chosen.append(node)
            np.minimum(least, between[k], out=least)
            if len(chosen) == most:
                break
    return chosen


def build_graph(vectors: np.ndarray, seed: int = 1) -> Graph:
    """Insert the rows of ``vectors`` one by one, each linked on layers drawn for it."""
    n = len(vectors)
    draws = np.random.default_rng(seed).random(n)
    tops = np.minimum(-np.log(1 - draws) / math.log(SLOTS), 12).astype(int)
    slots = [2 * SLOTS] + [SLOTS] * int(tops.max())
    graph = Graph(vectors, [np.full((n, s), -1, np.int32) for s in slots[:tops[0] + 1]], 0)
    seen, mark = np.zeros(n, np.int64), 0
    for node in range(1, n):
        query, top = vectors[node], int(tops[node])
        at, mark = graph.descend(query, min(top, len(graph.layers) - 1), seen, mark)
        for layer in range(min(top, len(graph.layers) - 1), -1, -1):
            mark += 1
            at = graph._search(query, at, BUILD_WIDTH, layer, seen, mark)
            links = graph.layers[layer]
            chosen = _spread(vectors, at, SLOTS)
            links[node, :len(chosen)] = chosen
            for other in chosen:
                own = links[other]
                if own[-1] < 0:
                    own[np.argmax(own < 0)] = node
                    continue
                near = np.append(own, node)
                gap = vectors[near] - vectors[other]
                order = sorted(zip(np.einsum("ij,ij->i", gap, gap).tolist(), near.tolist()))
                kept = _spread(vectors, order, len(own))
                own[:] = -1
                own[:len(kept)] = kept
        while top >= len(graph.layers):
            graph.layers.append(np.full((n, slots[len(graph.layers)]), -1, np.int32))
            graph.entry = node
    return graph


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is finite and not zero."""
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (vectors.select(F.col("vec_id").cast("long"),
                           F.col("embedding").cast("array<double>").alias("vector"))
            .filter(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & finite
                    & F.exists("vector", lambda x: x != 0)))


def shard_graphs(points: DataFrame, shards: int) -> DataFrame:
    """One row per shard: ``shard``, its vectors' ids and the graph as flat arrays."""
    def build(group: pa.Table) -> pa.Table:
        rows = np.array(group["vector"].to_pylist(), np.float64)
        order = np.lexsort(rows.T[::-1])           # the same graph however rows arrive
        graph = build_graph(rows[order].astype(np.float32))
        ids = group["ids"].take(pa.array(order))
        return pa.table({
            "shard": group["shard"][:1], "ids": pa.array([ids.to_pylist()]),
            "vectors": [rows[order].tobytes()], "layers": [[x.tobytes() for x in graph.layers]],
            "entry": [graph.entry]})

    # Vectors of one length share a shard, so that distances exist within it.
    shard = F.concat_ws("-", F.size("vector"), F.pmod(F.xxhash64("vector"), F.lit(shards)))
    return points.withColumn("shard", shard).groupBy("shard").applyInArrow(
        build, "shard string, ids array<array<long>>, vectors binary, layers array<binary>, entry long")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEAREST,
            shard_rows: int = SHARD_ROWS, width: int = SEARCH_WIDTH) -> DataFrame:
    """The ``k`` rows of ``vectors`` nearest each row of ``queries`` (both vec_id, embedding).

    A query's own ``vec_id`` is no candidate.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and the Euclidean distance as ``score``.
    """
    rows = _usable(vectors).distinct()
    # Of equal vectors only the k + 1 smallest ids can be among a query's nearest.
    least = Window.partitionBy("vector").orderBy("vec_id")
    points = materialize(
        rows.withColumn("at", F.row_number().over(least)).filter(F.col("at") <= k + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "points")
    shards = -(-points.count() // shard_rows) or 1
    graphs = materialize(shard_graphs(points, shards), "graphs")

    asked = materialize(_usable(queries).distinct(), "queries")
    blocks = -(-asked.count() // QUERY_BLOCK) or 1
    numbers = F.sequence(F.lit(0), F.lit(blocks - 1))
    visits = (asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
              .withColumn("shard", F.concat_ws("-", F.size("vector"), "part")))

    def search(index: pa.Table, group: pa.Table) -> pa.Table:
        found: list[tuple[int, int, float]] = []
        if index.num_rows and group.num_rows:
            ids = index["ids"][0].as_py()
            exact = np.frombuffer(index["vectors"][0].as_py()).reshape(len(ids), -1)
            layers = [np.frombuffer(x, np.int32).reshape(len(ids), -1)
                      for x in index["layers"][0].as_py()]
            graph = Graph(exact.astype(np.float32), layers, index["entry"][0].as_py())
            seen, mark = np.zeros(len(ids), np.int64), 0
            for query_id, vector in zip(group["vec_id"].to_pylist(), group["vector"].to_pylist()):
                query = np.array(vector)
                nodes, mark = graph.search(query.astype(np.float32), width, seen, mark)
                scores = np.sqrt(((exact[nodes] - query) ** 2).sum(axis=1))
                best = sorted((s, i) for s, node in zip(scores.tolist(), nodes)
                              for i in ids[node] if i != query_id)[:k]
                found += [(query_id, i, s) for s, i in best]
        columns = zip(*found) if found else ((), (), ())
        return pa.table([pa.array(c, t) for c, t in
                         zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                        ["query_id", "vec_id", "score"])

    met = (graphs.withColumn("block", F.explode(numbers)).groupBy("shard", "block")
           .cogroup(visits.groupBy("shard", "block"))
           .applyInArrow(search, "query_id long, vec_id long, score double"))
    merged = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (met.withColumn("rank", F.row_number().over(merged)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth row of the embeddings table."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(vectors, vectors.filter(F.col("vec_id") % 100 == 0))
