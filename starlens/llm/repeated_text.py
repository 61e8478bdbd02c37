"""Removing passages that occurred before, anywhere in the corpus, with suffix arrays.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts earlier: in a document
with a smaller id, or earlier in the same one.

1. Every window of ``LENGTH`` bytes names an anchor: of the ``GRAM``-byte strings in it, the one
   with the smallest hash. Equal windows have equal anchors, so windows whose anchor occurs
   once are unique and need no further work.
2. The windows of repeated anchors go to the shard of its anchor, which brings all equal
   windows together. Each shard orders its suffixes by rank refinement (Larsson and Sadakane):
   ranks for a prefix of n bytes give those for 2n, and only suffixes that still tie are sorted
   again. Ranks of 64 bytes at a suffix and at an offset of 36 tell which neighbours share a
   prefix of 100 bytes. Stretches that are equal as a whole go in once.
3. An anchor with more text than a shard holds is worked off in parts. Windows of earlier parts
   are kept as a sorted array of hashes, and those of later parts are looked up in it by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.llm.textarrays import span_hashes, text_chunks

LENGTH = 100
GRAM = 32
CHOICES = LENGTH - GRAM + 1
SHARD_BYTES = 2 << 20
NO_ID = -(1 << 63)
_PLACE = np.uint64((1 << 24) - 1)


def anchors(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """``(hash, run)``: the anchors of a text, each with the run of windows that have it.

    ``run`` is the first window shifted left by 32, plus twice the number of windows that follow it, plus 1 if
    the run is periodic: its windows find the same string at several places.
    """
    if len(data) < LENGTH:
        return (np.empty(0, np.int64),) * 2
    at = np.arange(len(data) - GRAM + 1)
    hashes = span_hashes(data, at, at + GRAM)
    # The place in the low bits makes the leftmost of equal strings the smallest.
    least = (hashes & ~_PLACE) | (at.astype(np.uint64) & _PLACE)
    width = 1
    while 2 * width <= CHOICES:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = CHOICES - width
    least = np.minimum(least[:len(least) - rest], least[rest:])
    start = np.arange(len(least))
    place = start + ((least & _PLACE).astype(np.int64) - start) % (1 << 24)
    moved = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    kind = hashes[place[moved]].view(np.int64)
    cut = np.flatnonzero(np.r_[True, kind[1:] != kind[:-1]])
    first, last, periodic = moved[cut], np.r_[moved[cut[1:]], len(place)] - 1, np.diff(np.r_[cut, len(kind)]) > 1
    return kind[cut], (first << 32) + 2 * (last - first) + periodic


def _texts(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    for first, data, offsets in text_chunks(column):
        for row in range(len(offsets) - 1):
            yield first + row, data[offsets[row] + 1:offsets[row + 1] - 1]


def _anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, found = [], [anchors(np.empty(0, np.uint8))]
        for row, data in _texts(batch.column("text")):
            found.append(anchors(data))
            rows.append(np.full(len(found[-1][0]), row))
        kind, run = (np.concatenate(x) for x in zip(*found))
        ids = batch.column("doc_id").take(pa.array(np.concatenate([*rows, np.empty(0, np.int64)]).astype(np.int64)))
        yield pa.RecordBatch.from_arrays([pa.array(kind), ids, pa.array(run)], ["anchor", "doc_id", "run"])


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of all windows that may have a repeated anchor."""
    names = ["anchor", "doc_id", "start", "bytes", "periodic"]
    for batch in batches:
        out = []
        for row, data in _texts(batch.column("text")):
            doc_id, text = batch.column("doc_id")[row].as_py(), data.tobytes()
            for found in batch.column("runs")[row].as_py():
                first, more = found["run"] >> 32, found["run"] & 0xFFFFFFFF
                out.append((found["anchor"], doc_id, first, text[first:first + (more >> 1) + LENGTH], bool(more & 1)))
        columns = list(zip(*out)) or [()] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.bool_()))],
            names)


def prefix_ranks(data: np.ndarray, depth: int) -> np.ndarray:
    """The rank of each suffix of ``data`` by its first ``depth`` bytes (8, 16, 32, ...); equal prefixes, equal ranks."""
    padded = np.r_[data, np.zeros(8, np.uint8)]
    key = np.zeros(len(data), np.uint64)
    for i in range(8):
        key <<= np.uint64(8)
        key |= padded[i:i + len(data)]
    order, known = np.argsort(key).astype(np.int32), 8
    key = key[order]
    start = np.where(np.r_[True, key[1:] != key[:-1]], np.arange(len(key), dtype=np.int32), np.int32(0))
    del key
    ranks = np.zeros(len(data) + depth, np.int32)
    ranks[order] = np.maximum.accumulate(start) + 1
    del start
    while known < depth:
        # Suffixes that tie with a neighbour; the others have their final rank.
        rank = ranks[order]
        tied = np.r_[False, rank[1:] == rank[:-1]]
        order = order[tied | np.r_[tied[1:], False]]
        if not len(order):
            break
        key = ranks[order].astype(np.int64) << 32
        key |= ranks[order + known]
        sorting = np.argsort(key)
        order, key = order[sorting], key[sorting]
        del sorting
        rank, place = (key >> 32).astype(np.int32), np.arange(len(order), dtype=np.int32)
        group = np.maximum.accumulate(np.where(np.r_[True, rank[1:] != rank[:-1]], place, np.int32(0)))
        part = np.maximum.accumulate(np.where(np.r_[True, key[1:] != key[:-1]], place, np.int32(0)))
        ranks[order] = rank + part - group
        known *= 2
    return ranks


def repeated_windows(parts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Windows of one shard: ``(data, at, part, repeated)``; the earliest of equal windows is not repeated.

    Parts that can have equal windows are ordered by document and start. ``at`` is a window's place in ``data``, the bytes of
    all parts. A shard is far smaller than 2 GB, so 32 bits hold any place in it.
    """
    data, sizes = np.frombuffer(b"".join(parts), np.uint8), np.array([len(p) for p in parts])
    begin, count = np.cumsum(sizes) - sizes, np.maximum(sizes - LENGTH + 1, 0)
    part = np.repeat(np.arange(len(parts), dtype=np.int32), count)
    at = np.arange(len(part), dtype=np.int32) + np.repeat((begin - np.cumsum(count) + count).astype(np.int32), count)
    ranks = prefix_ranks(data, 64)
    key = ranks[at].astype(np.int64) << 32
    key |= ranks[at + (LENGTH - 64)]
    del ranks
    order = np.argsort(key).astype(np.int32)
    key = key[order]
    group = np.flatnonzero(np.r_[True, key[1:] != key[:-1]][:len(key)])
    del key
    repeated = np.ones(len(order), bool)
    if len(order):
        repeated[np.minimum.reduceat(order, group)] = False
    return data, at, part, repeated


def _spans(doc: np.ndarray, start: np.ndarray) -> pa.RecordBatch:
    """Repeated window starts as covered byte spans."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    cut = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + LENGTH)][:len(doc)])
    last = np.r_[cut[1:], len(doc)][:len(cut)] - 1
    return pa.RecordBatch.from_arrays([pa.array(doc[cut]), pa.array(start[cut].astype(np.int32)),
                                       pa.array((start[last] + LENGTH).astype(np.int32))], ["doc_id", "begin", "end"])


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated spans of a partition sorted by anchor, document and start, a few megabytes at a time."""
    held, size = [], 0
    open_anchor, seen = None, np.empty(0, np.uint64)

    def shard(rows, following):
        nonlocal open_anchor, seen
        kinds, docs, starts = (np.array(x, np.int64) for x in list(zip(*rows))[:3])
        data, at, part, repeated = repeated_windows([r[3] for r in rows])
        first = np.r_[0, np.cumsum([len(r[3]) for r in rows])]

        def hashes(windows):
            return span_hashes(data, at[windows], at[windows] + LENGTH)

        if open_anchor is not None and len(seen):
            mine = np.flatnonzero((kinds == open_anchor)[part])
            looked_up = hashes(mine)
            place = np.minimum(np.searchsorted(seen, looked_up), len(seen) - 1)
            repeated[mine] |= seen[place] == looked_up
        if following != kinds[-1]:
            open_anchor, seen = None, seen[:0]
        else:
            fresh = hashes(np.flatnonzero((kinds == following)[part] & ~repeated))
            seen = np.union1d(seen, fresh) if open_anchor == following else np.unique(fresh)
            open_anchor = following
        part, at = part[repeated], at[repeated]
        return _spans(docs[part], starts[part] + at - first[part])

    # Equal stretches of an anchor need their suffixes sorted only once: all windows of the later ones are repeated.
    group, texts, copied = [], set(), []

    def needed():
        return group if len(group) > 1 or group and (group[0][4] or group[0][0] == open_anchor) else []

    for batch in batches:
        for row in zip(*(batch.column(n).to_pylist() for n in ("anchor", "doc_id", "start", "bytes", "periodic"))):
            if group and row[0] != group[0][0]:
                held += needed()
                group, texts = [], set()
            if row[3] in texts:
                if len(row[3]) >= LENGTH:
                    copied.append((row[1], row[2], row[2] + len(row[3])))
                continue
            texts.add(row[3])
            group.append(row)
            size += len(row[3])
            if size >= SHARD_BYTES:
                held += needed()
                if held:
                    yield shard(held, row[0])
                # What is left of the open anchor's group stays known through its windows.
                held, size, texts = [], 0, set()
                group = [] if open_anchor == row[0] else group
        if copied:
            columns = list(zip(*copied))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32()))],
                                             ["doc_id", "begin", "end"])
            copied = []
    held += needed()
    if held:
        yield shard(held, None)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's bytes without its spans."""
    for batch in batches:
        out = []
        for row, data in _texts(batch.column("text")):
            spans = batch.column("spans")[row].as_py() or []
            change = np.zeros(len(data) + 1, np.int64)
            for span in spans:
                change[span["begin"]] += 1
                change[span["end"]] -= 1
            gone = np.cumsum(change[:-1]) > 0
            runs = int((gone & ~np.r_[False, gone[:-1]]).sum()) if len(gone) else 0
            out.append((len(data), int(gone.sum()), runs, data[~gone].tobytes()))
        columns = list(zip(*out)) or [()] * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(),) * 3 + (pa.binary(),)))],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``documents``.

    ``kept`` has the UTF-8 bytes that are left and ``n_spans`` counts the removed runs. Strings are
    judged on the input, not on what is left. A null text counts as empty. ``doc_id`` must be a whole
    number; rows with a null one keep their text. Equal rows are the same document and give equal results.
    """
    # Never null, so that both joins below can share one shuffle of the texts.
    texts = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    found = texts.where(F.col("doc_id") != NO_ID).mapInArrow(_anchored, "anchor long, doc_id long, run long")
    often = F.count("*").over(Window.partitionBy("anchor"))
    runs = (found.withColumn("_often", often).where((F.col("_often") > 1) | (F.col("run") % 2 == 1))
            .groupBy("doc_id").agg(F.collect_set(F.struct("anchor", "run")).alias("runs")))
    parts = texts.join(runs, "doc_id").dropDuplicates(["doc_id"]).mapInArrow(
        _segments, "anchor long, doc_id long, start int, bytes binary, periodic boolean")
    shards = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spans = (parts.repartition(shards, "anchor").sortWithinPartitions("anchor", "doc_id", "start")
             .mapInArrow(_repeats, "doc_id long, begin int, end int")
             .groupBy("doc_id").agg(F.collect_set(F.struct("begin", "end")).alias("spans")))
    left = texts.join(spans, "doc_id", "left").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return left.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def run_without_repeats(spark, folder: str) -> DataFrame:
    """What is left of each document of the documents table, as counts and a digest."""
    left = without_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
