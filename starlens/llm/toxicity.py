"""Toxicity by a linear softmax over averaged subword embeddings.

A text is the bag of the distinct character n-grams (3 to 5 bytes, word borders included)
of its lower-cased words, hashed into buckets. Each bucket has an embedding; a text's vector is
their mean and a softmax layer on it gives the classes. Embeddings and layer are trained
together in numpy. A misspelt or inflected word shares most n-grams with the word it comes
from, so it is recognised without having been seen.

As the layer is linear, the product of each embedding with the layer is computed once after
training; scoring a text needs one number per n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.llm.labelled import collected_features, id_remainder, labelled_sample, rows_kept, scored
from starlens.llm.textarrays import text_chunks

SAMPLE = (3000, 1500)  # most documents labelled 0 and 1 that the model is fitted to
BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
SIZES = (3, 4, 5)
DIMENSIONS = 4
RUN_BYTES = 1 << 18  # text whose subwords are held at a time
LEAST_TEXTS = 5
PADDING = 100  # subwords with the embedding 0 added to every text, so that a few words alone decide little
TOXIC_FROM = 0.5
HELD_OUT_FOLD = 0

_OUTSIDE = np.ones(256, bool)
_OUTSIDE[list(b"0123456789abcdefghijklmnopqrstuvwxyz")] = False
_OUTSIDE[128:] = False


def _chunk_ngrams(data: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Positions and buckets of the n-grams of each size that hold no word border but at their ends."""
    outside = _OUTSIDE[data]
    values = np.where(outside, 32, data).astype(np.uint64)
    packed, crossed, out = values, np.zeros(len(values), bool), []
    for size in range(2, max(SIZES) + 1):
        packed = packed[:-1] | (values[size - 1:] << np.uint64(8 * (size - 1)))
        # Inner bytes must be word bytes: the last byte of the shorter n-gram is now an inner one.
        crossed = crossed[:-1] | outside[size - 2:-1] if size > 2 else crossed[:-1]
        if size in SIZES:
            at = np.flatnonzero(~crossed)
            out.append((at, ((packed[at] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)))
    return out


def subword_runs(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(rows, buckets)`` of the distinct subwords of each text, sorted by row, for one run of texts at a time."""
    for first, data, offsets in text_chunks(pc.utf8_lower(texts), RUN_BYTES):
        rows = np.repeat(np.arange(len(offsets) - 1) << BUCKET_BITS, np.diff(offsets))
        keys = np.concatenate([rows[at] + ids for at, ids in _chunk_ngrams(data)])
        keys.sort()  # takes a fraction of the time of np.unique
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        keys = keys[new]
        yield first + (keys >> BUCKET_BITS), keys & (BUCKETS - 1)


def subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(rows, buckets)`` of the distinct subwords of each text, sorted by row."""
    return tuple(np.concatenate(x) for x in zip((np.empty(0, np.int64),) * 2, *subword_runs(texts)))


@dataclass
class ToxicityModel:
    """Each subword's part in the difference of the two classes' logits, and their bias."""

    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability from 0 to 1 that each text is toxic."""
        count, total = np.full(len(texts), PADDING), np.zeros(len(texts))
        for rows, ids in subword_runs(texts):
            if len(rows):
                run = slice(rows[0], rows[-1] + 1)
                count[run] += np.bincount(rows - rows[0])
                total[run] += np.bincount(rows - rows[0], self.weights[ids])
        logits = total / count + self.bias
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def _softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(1, keepdims=True))
    return odds / odds.sum(1, keepdims=True)


def fit_toxicity(sample: DataFrame, passes: int = 8, batch: int = 50, rate: float = 0.3) -> ToxicityModel:
    """The model for a bounded sample of ``target, text``; without both labels all scores are those of the one, or 0.5.

    Embeddings and layer follow the gradient of the log loss with a step size of their own each.
    Subwords of fewer than ``LEAST_TEXTS`` sampled texts keep the embedding 0.
    """
    targets, rows = collected_features(sample, subwords)
    if len(set(targets.tolist())) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 30.0 * (2 * int(targets[0]) - 1) if len(targets) else 0.0)
    known = np.bincount(np.concatenate(rows), minlength=BUCKETS) >= LEAST_TEXTS
    place, size = np.cumsum(known) - 1, int(known.sum())
    share = np.array([1 / (len(ids) + PADDING) for ids in rows], np.float32)
    rows = [place[ids[known[ids]]] for ids in rows]
    filled = np.flatnonzero([len(ids) > 0 for ids in rows])
    rng = np.random.default_rng(3)
    parts = [rng.normal(0, 0.01, (size, DIMENSIONS)), rng.normal(0, 1, (DIMENSIONS, 2)), np.zeros(2)]
    parts = vectors, layer, bias = [x.astype(np.float32) for x in parts]
    speeds = [np.full_like(x, 1e-8) for x in parts]
    for _ in range(passes):
        for picked in np.array_split(rng.permutation(filled), max(1, len(filled) // batch)) if len(filled) else ():
            counts = np.array([len(rows[i]) for i in picked])
            flat, starts = np.concatenate([rows[i] for i in picked]), np.cumsum(counts) - counts
            means = np.stack([np.add.reduceat(column[flat], starts) for column in vectors.T], 1) * share[picked, None]
            error = _softmax(means @ layer + bias)
            error[np.arange(len(picked)), targets[picked]] -= 1
            error /= len(picked)
            back = (error @ layer.T) * share[picked, None]
            pull = np.stack([np.bincount(flat, np.repeat(column, counts), minlength=size) for column in back.T], 1)
            for part, speed, gradient in zip(parts, speeds, (pull, means.T @ error, error.sum(0))):
                speed += gradient**2
                part -= rate * gradient / np.sqrt(speed)
    weights = np.zeros(BUCKETS, np.float32)
    weights[known] = vectors @ (layer[:, 1] - layer[:, 0])
    return ToxicityModel(weights, float(bias[1] - bias[0]))


def _held_out() -> Column:
    return F.coalesce(id_remainder(5) == HELD_OUT_FOLD, F.lit(False))


def score_toxicity(documents: DataFrame, labels: DataFrame, sample: tuple[int, int] = SAMPLE) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``documents``.

    The model is fitted to a bounded sample (``sample``) of the labelled documents; held-out documents (by a
    hash of their id) are never among them. Only the text is scored, all of it; a null text counts
    as empty, and a text without words gets the score of the bias alone. Repeated rows are scored
    one by one; other columns are not read; an empty table gives an empty result.
    """
    model = fit_toxicity(labelled_sample(documents, labels, "toxic", ~_held_out(), sample))
    return scored(documents, model.score).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def without_toxic(documents: DataFrame, labels: DataFrame, sample: tuple[int, int] = SAMPLE) -> DataFrame:
    """The rows of ``documents``, all columns as they are, whose text the model of :func:`score_toxicity` does not reject.

    Each row is judged by its own text in the pass that reads it, whatever its id; null texts stay.
    """
    model = fit_toxicity(labelled_sample(documents, labels, "toxic", ~_held_out(), sample))
    return rows_kept(documents, lambda texts: model.score(texts) < TOXIC_FROM)


def run_score_toxicity(spark, folder: str) -> DataFrame:
    """Toxicity scores of the documents table, learned from the labels table."""
    return score_toxicity(*(spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels")))
