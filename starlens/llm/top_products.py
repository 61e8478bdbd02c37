"""Exact search for the highest inner products with ball trees.

Each shard's vectors stand in a ball tree: a node has a centre and a radius that covers its
vectors, so no inner product with a query exceeds the centre's plus radius times the query's
norm. Every query descends first into the child with the higher bound and skips nodes whose
bound is below its k-th best score so far. A first pass searches only the shard in which a
query itself lies; its k-th score is then shared with the search of all other shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.vectors import BLOCK, Best, asked_parts, best_rows, matrix, searched, usable_vectors
from starlens.session import checkpoint_root

LEAF = 1024
FOUND = "query_id long, vec_id long, score long"


class BallTree:
    """Nodes as ``(centre, radius, rows, children)``; a leaf has rows and no children."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self.vectors, self.ids = vectors, ids
        self.root = self._node(np.arange(len(vectors)))

    def _node(self, rows: np.ndarray):
        points = self.vectors[rows]
        centre = points.mean(0)
        away = np.linalg.norm(points - centre, axis=1)
        radius = away.max()
        if len(rows) <= LEAF:
            return centre, radius, rows, None
        one = points[away.argmax()]
        other = points[np.linalg.norm(points - one, axis=1).argmax()]
        order = np.argpartition(points @ (other - one), len(rows) // 2)
        halves = np.split(order, [len(rows) // 2])
        return centre, radius, None, [self._node(rows[half]) for half in halves]

    def search(self, queries: np.ndarray, query_ids: np.ndarray, k: int, floor: np.ndarray) -> Best:
        """The ``k`` best rows for each query that score at least ``floor``, leaving out the query's own row."""
        best, norms = Best(len(queries), k, floor), np.linalg.norm(queries, axis=1)

        def visit(node, asked: np.ndarray) -> None:
            _, _, rows, children = node
            if children is None:
                scores = queries[asked] @ self.vectors[rows].T
                scores[query_ids[asked, None] == self.ids[rows]] = -np.inf
                best.add(asked, scores, self.ids[rows])
                return
            # A little above the exact bound, so that rounding never hides a tie.
            bounds = [(queries[asked] @ c + norms[asked] * r) * (1 + 1e-12) + 1e-6 * (1 + r) for c, r, _, _ in children]
            left_first = bounds[0] >= bounds[1]
            for group, order in ((left_first, (0, 1)), (~left_first, (1, 0))):
                for child in order:
                    going = asked[group & (bounds[child] >= best.floor[asked])]
                    if len(going):
                        visit(children[child], going)

        visit(self.root, np.arange(len(queries)))
        return best


def _search(k: int):
    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        names = [f.split()[0] for f in FOUND.split(", ")]
        if not len(rows) or not len(queries):
            return pa.table({n: pa.array([], pa.int64()) for n in names})
        ids, asked, floor = queries["vec_id"].to_numpy(), matrix(queries), queries["floor"].to_numpy()
        tree, out = BallTree(matrix(rows), rows["vec_id"].to_numpy()), []
        for part in asked_parts(len(ids)):
            query, found, scores = tree.search(asked[part], ids[part], k, floor[part]).found()
            out.append((ids[part][query], found, scores.astype(np.int64)))
        return pa.table(dict(zip(names, map(np.concatenate, zip(*out)))))
    return run


def top_products(embeddings: DataFrame, scale: int, every: int, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest integer inner products of each query.

    Components count as ``floor(scale * x)``. Queries are the rows whose ``vec_id`` is divisible by
    ``every``; all other rows are candidates. Ties go to the smaller id. Vectors that are null, empty or
    hold null or non-finite components take no part, and vectors are compared with those of their own
    length. Scores are exact below 2**53. Repeated ids count as the same vector's rows: none is a
    candidate for its own id.
    """
    checkpoint_root(embeddings.sparkSession)
    rows = usable_vectors(embeddings).withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    queries = rows.where(F.col("vec_id") % every == 0).dropDuplicates(["vec_id"]).withColumn("floor", F.lit(float("-inf")))
    at_home = searched(rows, queries, F.lit(0), 1, _search(k), FOUND).checkpoint()
    floors = (at_home.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("least")).where(F.col("n") == k)
              .select(F.col("query_id").alias("vec_id"), F.col("least").cast("double").alias("shared")))
    shards = rows.select("shard").distinct().withColumnRenamed("shard", "other")
    elsewhere = (queries.join(floors, "vec_id", "left").withColumn("floor", F.coalesce("shared", "floor")).drop("shared")
                 .join(shards, (F.col("shard.length") == F.col("other.length")) & (F.col("shard") != F.col("other")))
                 .drop("shard").withColumnRenamed("other", "shard"))
    blocks = max(1, -(-queries.count() // BLOCK))
    others = searched(rows, elsewhere, F.pmod(F.xxhash64(F.lit(1), "vec_id"), F.lit(blocks)), blocks, _search(k), FOUND)
    return best_rows(at_home.unionByName(others), k)


def run_top_products(spark, folder: str) -> DataFrame:
    """The five best partners of every fiftieth embedding by inner product, components in 256ths."""
    return top_products(spark.read.parquet(f"{folder}/embeddings.parquet"), scale=256, every=50, k=5)
