"""The language of documents by multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased and everything but letters becomes a single space. Each n-gram of
the characters left, spaces included, is hashed into a bucket. Learning counts buckets per
language over all documents whose language is known: every task counts its own part and
Spark adds the counts up. A text's score for a language is the sum of the log-probabilities
of its n-grams there. The matrix of log-probabilities has a fixed number of rows and a column
for each language, and is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.labelled import id_remainder

SIZES = (1, 2, 3, 4)
BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
DOCUMENTS = BUCKETS  # stands for the number of documents among a language's counts
SMOOTHING = 0.5
RUN_CHARACTERS = 1 << 18
HELD_OUT_FOLD = 2
UNDETERMINED = "und"


def letter_runs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, code points, offsets)`` of runs of texts, reduced to lower-case letters between single spaces.

    ``offsets`` has one entry more than the run has rows. Texts without letters, and null ones, are empty.
    """
    plain = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), "")),
                                       r"[^\p{L}\p{M}]+", " ")
    space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    plain = pc.binary_join_element_wise(space, pc.utf8_trim(plain, " "), space, nothing)
    plain = pc.if_else(pc.match_substring_regex(plain, r"\p{L}"), plain, nothing)
    ends = np.cumsum(pc.utf8_length(plain).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(plain):
        before = ends[first - 1] if first else 0
        end = max(first + 1, int(np.searchsorted(ends, before + RUN_CHARACTERS, side="right")))
        points = np.frombuffer("".join(plain[first:end].to_pylist()).encode("utf-32-le"), np.uint32)
        yield first, points, np.r_[0, ends[first:end] - before]
        first = end


def ngram_buckets(points: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(rows, buckets)`` of all n-grams of each size that lie within one text."""
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    key = np.zeros(len(points), np.uint64)
    for size in range(1, max(SIZES) + 1):
        if len(points) < size:
            return
        key = key[:len(points) - size + 1] * np.uint64(0x100000001B3) + points[size - 1:] + np.uint64(1)
        if size in SIZES:
            inside = row[:len(key)] == row[size - 1:]
            hashed = (key[inside] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)
            yield row[:len(key)][inside], hashed.astype(np.int64)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each bucket occurs in each language of a partition, and the number of its documents."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang in pc.unique(batch.column("lang")).to_pylist():
            mine = counts.setdefault(lang, np.zeros(BUCKETS + 1, np.int64))
            texts = batch.column("text").filter(pc.equal(batch.column("lang"), lang))
            mine[DOCUMENTS] += len(texts)
            for _, points, offsets in letter_runs(texts):
                for _, buckets in ngram_buckets(points, offsets):
                    mine[:BUCKETS] += np.bincount(buckets, minlength=BUCKETS)
    for lang, mine in counts.items():
        seen = np.flatnonzero(mine)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(seen), pa.string()), pa.array(seen.astype(np.int32)), pa.array(mine[seen])],
            ["lang", "bucket", "n"])


@dataclass
class LanguageModel:
    """The learned languages in code point order, each with a column of log-probabilities and a prior."""

    languages: list[str]
    logs: np.ndarray
    priors: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability among the learned ones."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        known = np.zeros(len(texts), bool)
        sums = np.zeros((len(texts), len(self.languages)))
        for first, points, offsets in letter_runs(texts):
            rows = slice(first, first + len(offsets) - 1)
            known[rows] = np.diff(offsets) > 0
            for row, buckets in ngram_buckets(points, offsets):
                for column in range(len(self.languages)):
                    sums[rows, column] += np.bincount(row, self.logs[column, buckets], minlength=len(offsets) - 1)
        # Each character counts once for every size of n-gram, which are far from independent.
        sums = sums / len(SIZES) + self.priors
        odds = np.exp(sums - sums.max(1, keepdims=True))
        best = sums.argmax(1)
        names = [self.languages[b] if k else UNDETERMINED for b, k in zip(best.tolist(), known.tolist())]
        return names, np.where(known, odds.max(1) / odds.sum(1), 0.0)


def fit_languages(documents: DataFrame) -> LanguageModel:
    """The model learned from all rows of ``text, lang`` with a language.

    The driver gets ``BUCKETS`` counts for each language at most.
    """
    counts = (documents.select("text", F.col("lang").cast("string").alias("lang")).where("lang is not null")
              .mapInArrow(_counted, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(set(counts["lang"].to_pylist()))
    place = pc.index_in(counts["lang"].combine_chunks(), pa.array(languages, pa.string())).to_numpy(zero_copy_only=False)
    seen = np.zeros((len(languages), BUCKETS + 1))
    seen[place.astype(np.int64), counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    often = seen[:, :BUCKETS] + SMOOTHING
    return LanguageModel(languages, np.log(often / often.sum(1, keepdims=True)).astype(np.float32),
                         np.log(seen[:, DOCUMENTS] / max(seen[:, DOCUMENTS].sum(), 1)))


def predict_languages(documents: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every row of ``documents``.

    The model learns from the text and ``lang`` of all documents with a language, except the held-out ones (a
    quarter, by a hash of the id); ids are never features. The whole text is read. ``lang_pred`` is ``und`` and
    ``score`` 0 if the text is null or has no letter, or if no language was learned; ties go to the language first
    in code point order. Rows with a null id are never held out. Repeated rows are predicted one by one; other columns
    are not read; an empty table gives an empty result.
    """
    held_out = F.coalesce(id_remainder(4) == HELD_OUT_FOLD, F.lit(False))
    # Only plain values are broadcast: workers need not have this package.
    model = documents.sparkSession.sparkContext.broadcast(astuple(fit_languages(documents.where(~held_out))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = LanguageModel(*model.value)
        for batch in batches:
            names, scores = learned.predict(batch.column("text"))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(names, pa.string()), pa.array(scores)],
                                             ["doc_id", "held_out", "lang_pred", "score"])

    rows = documents.select("doc_id", held_out.alias("held_out"), "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {id_type}, held_out boolean, lang_pred string, score double")


def run_predict_languages(spark, folder: str) -> DataFrame:
    """The language of every document of the documents table."""
    return predict_languages(spark.read.parquet(f"{folder}/documents.parquet"))
