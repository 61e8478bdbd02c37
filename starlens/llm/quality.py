"""Text quality by a support vector machine on naive Bayes features.

A document's features are its words and pairs of words, hashed into buckets, and the n-grams
(n = 1 to 3) of its tokens' shapes: capitals, closing character, and whether the token repeats
the one before it. Words tell good wording from bad; shapes tell shouted, repeated or
symbol-ridden text from prose in any language.

Each n-gram counts once per document and is scaled by its log-count ratio, the logarithm
of how much more often good documents have it than bad ones. A linear hinge-loss model is
fitted to the scaled indicators by dual coordinate descent, and a logistic curve turns its
margins into scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.labelled import collected_features, id_remainder, labelled_sample, scored
from starlens.llm.textarrays import mixed, span_hashes, text_chunks, words

SAMPLE = (2000, 2000)  # most documents labelled 0 and 1 that the model is fitted to
GOOD_FROM = 0.7
HELD_OUT_FOLD = 2

# Case (no letter, lower, capitalised, shouted) x closing character x repeat of the token before.
_CLOSING = np.zeros(256, np.int64)
_CLOSING[list(b".,;:")] = 1
_CLOSING[list(b"!?")] = 2
_CLOSING[list(b"'\")]}")] = 3
_CLOSING[list(b"#$%&*+-/<=>@^_`{|~\\([")] = 4
_CLOSING[list(b"0123456789")] = 5
SHAPES = 4 * 6 * 2
SHAPE_NGRAMS = SHAPES + SHAPES**2 + SHAPES**3
WORD_BITS = 18
FEATURES = SHAPE_NGRAMS + (1 << WORD_BITS)
LEAST_TEXTS = 5  # sampled texts that a word or pair must be in to count
RUN_BYTES = 1 << 18  # text whose features are held at a time

_UPPER = np.zeros(256, np.int32)
_UPPER[list(range(65, 91))] = 1
_LETTER = _UPPER.copy()
_LETTER[list(range(97, 123))] = 1
_LETTER[128:] = 1


def _word_bucket(hashes: np.ndarray) -> np.ndarray:
    return SHAPE_NGRAMS + (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)


def feature_runs(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(rows, ids)`` of the distinct features of each text, sorted by row, for one run of texts at a time."""
    for first, data, offsets in text_chunks(texts, RUN_BYTES):
        starts, ends = words(data)
        if not len(starts):
            continue
        row = np.searchsorted(offsets, starts, side="right") - 1
        upper, letter = (np.concatenate([[0], np.cumsum(table[data])]) for table in (_UPPER, _LETTER))
        upper, letter = upper[ends] - upper[starts], letter[ends] - letter[starts]
        case = np.where(letter == 0, 0, np.where(upper == 0, 1, np.where((upper > 1) & (2 * upper >= letter), 3, 2)))
        hashes = span_hashes(data, starts, ends)
        repeat = np.zeros(len(row), np.int64)
        repeat[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
        shape = (case * 6 + _CLOSING[data[ends - 1]]) * 2 + repeat
        pairs = np.flatnonzero(row[1:] == row[:-1])
        triples = np.flatnonzero(row[2:] == row[:-2])
        pair = shape[:-1] * SHAPES + shape[1:]
        ids = np.concatenate([shape, SHAPES + pair[pairs],
                              SHAPES + SHAPES**2 + pair[triples] * SHAPES + shape[triples + 2],
                              _word_bucket(hashes), _word_bucket(mixed(hashes[pairs] * np.uint64(31) + hashes[pairs + 1]))])
        rows = np.concatenate([row, row[pairs], row[triples], row, row[pairs]])
        keys = np.unique(rows * FEATURES + ids)
        yield first + keys // FEATURES, keys % FEATURES


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(rows, ids)`` of the distinct features of each text, sorted by row."""
    return tuple(np.concatenate(x) for x in zip((np.empty(0, np.int64),) * 2, *feature_runs(texts)))


@dataclass
class QualityModel:
    """Weight of each feature (log-count ratio times fitted weight), and the margin's logistic curve."""

    weights: np.ndarray
    slope: float
    shift: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability from 0 to 1 that each text is good."""
        margins = np.zeros(len(texts))
        for rows, ids in feature_runs(texts):
            margins[rows[0]:rows[-1] + 1] += np.bincount(rows - rows[0], self.weights[ids])
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -30, 30)))


def fit_hinge(rows: list[np.ndarray], values: np.ndarray, signs: np.ndarray, cost: float = 1.0,
              passes: int = 30) -> np.ndarray:
    """Weights of a linear model with squared norm and hinge loss, by dual coordinate descent.

    ``rows`` has the ids of each example's features and ``values`` the value of every feature.
    """
    weights, alpha = np.zeros(len(values)), np.zeros(len(rows))
    norms = np.array([np.square(values[ids]).sum() for ids in rows])
    rng = np.random.default_rng(5)
    for _ in range(passes):
        largest = 0.0
        for i in rng.permutation(len(rows)):
            if norms[i] == 0:
                continue
            ids = rows[i]
            slack = signs[i] * (weights[ids] @ values[ids]) - 1
            moved = min(max(alpha[i] - slack / norms[i], 0.0), cost)
            if moved != alpha[i]:
                weights[ids] += (moved - alpha[i]) * signs[i] * values[ids]
                largest = max(largest, abs(moved - alpha[i]) * norms[i])
                alpha[i] = moved
        if largest < 1e-3:
            break
    return weights


def fit_logistic(margins: np.ndarray, targets: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn margins into probabilities, by Newton steps on smoothed targets."""
    good, bad = (targets == 1).sum(), (targets == 0).sum()
    wanted = np.where(targets == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    x = np.stack([margins, np.ones(len(margins))], 1)
    curve = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        gradient = x.T @ (p - wanted) + 1e-3 * curve
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), gradient)
        curve -= np.clip(step, -2, 2)
    return float(curve[0]), float(curve[1])


def fit_quality(sample: DataFrame) -> QualityModel:
    """The model for a bounded sample of ``target, text``; without both labels all scores are those of the one, or 0.5."""
    targets, rows = collected_features(sample, features)
    if len(set(targets.tolist())) < 2:
        return QualityModel(np.zeros(FEATURES), 0.0, 30.0 * (2 * int(targets[0]) - 1) if len(targets) else 0.0)
    seen = [np.bincount(np.concatenate([r for r, t in zip(rows, targets) if t == target]), minlength=FEATURES) + 1.0
            for target in (0, 1)]
    ratio = np.log(seen[1] / seen[1].sum()) - np.log(seen[0] / seen[0].sum())
    often = seen[0] + seen[1] - 2
    ratio[(often == 0) | ((often < LEAST_TEXTS) & (np.arange(FEATURES) >= SHAPE_NGRAMS))] = 0
    weights = ratio * fit_hinge(rows, ratio, np.where(targets == 1, 1.0, -1.0))
    margins = np.array([weights[r].sum() for r in rows])
    return QualityModel(weights, *fit_logistic(margins, targets))


def score_quality(documents: DataFrame, labels: DataFrame, sample: tuple[int, int] = SAMPLE) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``documents``.

    The model is fitted to a bounded sample (``sample``) of the labelled documents; held-out documents (by a
    hash of their id) are never among them. Only the text is scored, all of it; a null text counts
    as empty and gets the score of a text without tokens. Repeated rows are scored one by one; other columns
    are not read; an empty table gives an empty result.
    """
    held_out = F.coalesce(id_remainder(4) == HELD_OUT_FOLD, F.lit(False))
    model = fit_quality(labelled_sample(documents, labels, "quality", ~held_out, sample))
    return scored(documents, model.score).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def run_score_quality(spark, folder: str) -> DataFrame:
    """Quality scores of the documents table, learned from the labels table."""
    return score_quality(*(spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels")))
