"""Hard negatives: rows of another label that score nearly as high with an anchor as its positives.

Searches skip most exact scores by segment summaries. A vector is cut into segments and each one
is summed up by its mean and its deviation, the length of what is left without the mean. The inner
product of two segments is their size times the means' product, give or take the product of the
deviations, so summaries bound a whole score from both sides. Bounds are first taken with one
long segment, then with ever shorter ones for the rows that are still possible, and only what is
left is scored exactly.

The bounds also set the bar: if k rows surely lie within the asked range, no row whose upper bound
is below the k-th highest of their lower bounds can be among the best k.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.llm.vectors import BLOCK, matrix, searched, usable_vectors
from starlens.session import checkpoint_root

SEGMENTS = (1, 4, 16)
POSITIVES = 5
NEGATIVES = 10
FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


class Summaries:
    """Weighted means and deviations of the segments of each row of ``vectors``, from few segments to many."""

    def __init__(self, vectors: np.ndarray):
        self.levels = []
        for count in SEGMENTS:
            starts = np.unique(np.arange(count) * vectors.shape[1] // count)
            sizes = np.diff(np.r_[starts, vectors.shape[1]])
            means = np.add.reduceat(vectors, starts, axis=1) / sizes
            rest = np.add.reduceat((vectors - np.repeat(means, sizes, axis=1)) ** 2, starts, axis=1)
            # With the size's root in both means, their product is the segments' mean part of the inner product.
            self.levels.append((means * np.sqrt(sizes), np.sqrt(rest)))


def best_within(rows: Summaries, vectors: np.ndarray, anchor: Summaries, which: int, product: np.ndarray, open_rows: np.ndarray,
                lows: np.ndarray, highs: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each range from ``lows`` to ``highs``: ``(places, scores)`` of the ``open_rows`` in it that can be among the best ``k``.

    ``anchor`` has the summaries of the vector ``product`` in row ``which``. All rows with the k-th best score are among them.
    Scores are whole numbers, so half of one is room enough for rounding.
    """
    left, bars = open_rows, lows.copy()
    for (means, deviations), (mean, deviation) in zip(rows.levels, anchor.levels):
        middle, off = means[left] @ mean[which], deviations[left] @ deviation[which]
        lower, upper, possible = middle - off, middle + off, np.zeros(len(left), bool)
        for i, (low, high) in enumerate(zip(lows, highs)):
            sure = lower[(lower >= low) & (upper <= high)]
            if len(sure) >= k:
                bars[i] = max(bars[i], np.partition(sure, len(sure) - k)[len(sure) - k])
            possible |= (upper >= bars[i] - 0.5) & (lower <= high + 0.5)
        left = left[possible]
    scores = vectors[left] @ product
    for low, high in zip(lows, highs):
        inside = np.flatnonzero((scores >= low) & (scores <= high))
        if len(inside) > k:
            inside = inside[scores[inside] >= np.partition(scores[inside], len(inside) - k)[len(inside) - k]]
        yield left[inside], scores[inside]


def _search(k: int, same_label: bool):
    """Searches a shard for the best ``k`` rows of each query that have its label, or another one, and a score from low to high."""
    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        names = [f.split()[0] for f in FOUND.split(", ")]
        out = [(np.empty(0, np.int64),) * 5]
        if len(rows) and len(queries):
            vectors, ids, labels = matrix(rows), rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            asked = matrix(queries)
            index, anchors = Summaries(vectors), Summaries(asked)
            anchor, label, positive, value, low, high = (
                queries[c].to_numpy() for c in ("vec_id", "label", "positive_id", "positive_score", "low", "high"))
            by_anchor = np.argsort(anchor, kind="stable")
            for mine in np.split(by_anchor, np.flatnonzero(np.diff(anchor[by_anchor])) + 1):
                q = mine[0]
                open_rows = np.flatnonzero(((labels == label[q]) == same_label) & (ids != anchor[q]))
                results = best_within(index, vectors, anchors, q, asked[q], open_rows, low[mine], high[mine], k)
                for i, (places, scores) in zip(mine, results):
                    order = np.lexsort((ids[places], -scores))[:k]
                    found = ids[places[order]]
                    out.append((*(np.full(len(found), x[i]) for x in (anchor, positive, value)), found, scores[order].astype(np.int64)))
        return pa.table(dict(zip(names, map(np.concatenate, zip(*out)))))
    return run


def _best_of_all_shards(rows: DataFrame, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The best ``k`` rows for each query, with their rank; every shard sends ``k`` rows for each at most."""
    shards = rows.select("shard").distinct().withColumnRenamed("shard", "other")
    asked = (queries.join(shards, F.col("shard.length") == F.col("other.length")).drop("shard").withColumnRenamed("other", "shard"))
    blocks = max(1, -(-queries.count() // BLOCK))
    found = searched(rows, asked, F.pmod(F.xxhash64(F.lit(1), "vec_id"), F.lit(blocks)), blocks,
                     _search(k, same_label), FOUND)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(embeddings: DataFrame, scale: int, every: int, least_percent: int = 30, most_percent: int = 90) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for every anchor and positive.

    Components count as ``floor(scale * x)`` and a score is the integer inner product with the anchor. Anchors are the
    rows whose ``vec_id`` is divisible by ``every``; the positives of one are the ``POSITIVES`` best other rows of its
    ``label`` (a whole number). For each positive the best ``NEGATIVES`` rows of other labels are returned whose score
    is from ``least_percent`` to ``most_percent`` of the positive's; a positive with a negative score has none. Ties go to the
    smaller id. Rows with a null label, or a vector that is null, empty or holds null or non-finite components, take no part,
    and vectors are compared with those of their own length. Rows that share an id are never each other's candidates.
    Scores are exact below 2**53. Other columns are not read; an empty table gives an empty result.
    """
    checkpoint_root(embeddings.sparkSession)
    rows = (usable_vectors(embeddings, "label").withColumn("label", F.col("label").cast("long"))
            .withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double"))))
    anchors = rows.where(F.col("vec_id") % every == 0).dropDuplicates(["vec_id"])
    unbounded = anchors.withColumns({"positive_id": F.lit(0).cast("long"), "positive_score": F.lit(0).cast("long"),
                                     "low": F.lit(float("-inf")), "high": F.lit(float("inf"))})
    positives = (_best_of_all_shards(rows, unbounded, POSITIVES, True)
                 .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
                 .distinct().where("positive_score >= 0").checkpoint())
    asked = (anchors.join(positives, anchors.vec_id == positives.anchor_id).drop("anchor_id")
             .withColumn("low", F.ceil(F.col("positive_score") * least_percent / 100).cast("double"))
             .withColumn("high", F.floor(F.col("positive_score") * most_percent / 100).cast("double")))
    return _best_of_all_shards(rows, asked, NEGATIVES, False).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
