"""Bounded samples of labelled documents, and scores of all documents by a fitted model."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(divisor: int) -> Column:
    """crc32 of the document id written as text, modulo ``divisor``: splits documents into stable folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, usable: Column,
                    most: tuple[int, int]) -> DataFrame:
    """``target, text`` of up to ``most[0]`` documents labelled 0 and ``most[1]`` labelled 1.

    Only documents for which ``usable`` holds can be drawn. They are drawn by a hash of the id, so
    the same rows give the same sample.
    """
    known = labels.select("doc_id", F.col(label).alias("target")).where(usable).distinct()
    drawn = [known.where(F.col("target") == t).orderBy(F.xxhash64("doc_id")).limit(most[t]) for t in (0, 1)]
    # At most sum(most) rows, so every executor can hold them and no text is shuffled.
    return (documents.select("doc_id", "text").join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id")
            .select("target", "text"))


def collected_features(sample: DataFrame, features: Callable) -> tuple[np.ndarray, list[np.ndarray]]:
    """Targets and feature ids of a bounded sample.

    ``features`` turns an array of texts into ``(rows, ids)``, sorted by row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, ids = features(batch.column("text"))
            at = np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("target").cast(pa.int32()), pa.ListArray.from_arrays(at, ids.astype(np.int32))],
                ["target", "ids"])

    table = sample.mapInArrow(run, "target int, ids array<int>").toArrow()
    return table["target"].to_numpy(), [x.values.to_numpy() for x in table["ids"]]


def scored(documents: DataFrame, score: Callable) -> DataFrame:
    """``doc_id, score`` of every document; ``score`` turns an array of texts into scores."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score(batch.column("text")), pa.float64())],
                                             ["doc_id", "score"])

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def rows_kept(documents: DataFrame, keep: Callable) -> DataFrame:
    """The rows of ``documents`` for whose text ``keep`` holds; it turns an array of texts into booleans, null texts stay."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            yield batch.filter(pa.array(keep(texts) | texts.is_null().to_numpy(zero_copy_only=False)))

    return documents.mapInArrow(run, documents.schema)
