"""Packing tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut; all other pieces stay whole. Pieces are dealt out
at random to groups of about ``GROUP`` and each group is packed by itself: first best fit,
longest piece first, then a local search that tries to empty the least filled sequence. It
moves a piece from there into another sequence's gap, or exchanges one or two pieces for a
shorter one, whichever carries most tokens over. Every step raises the sum of squared fills,
so the search ends. It stops as soon as no packing could use fewer sequences.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import combinations_with_replacement
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.session import checkpoint_root

CAPACITY = 2048
GROUP = 50_000
SEPARATOR = 0
CACHED_WORDS = 400_000


def default_tokenizer() -> str:
    """The lower-casing word tokenizer of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


# The tokenizer's own way to split lower-cased text, for the letters of Latin-1.
_LETTERS = "a-z\u00aa\u00b5\u00ba\u00df-\u00f6\u00f8-\u00ff"
_NUMBERS = "0-9\u00b2\u00b3\u00b9\u00bc-\u00be"
_BLANK = " \t\n\v\f\r\u0085\u00a0"
WORD = f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_NUMBERS}]|[^{_BLANK}{_LETTERS}{_NUMBERS}]+"


def _word_ids(definition: str):
    """A function from a text to its token ids as little-endian bytes.

    Texts in Latin-1 are split at blanks and then as the tokenizer does, and each word is encoded once and
    remembered; others are encoded whole, and so are texts that may name a special token or hold a separator
    character that only Python takes for a blank.
    """
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer, split = Tokenizer.from_str(definition), re.compile(WORD).findall
    known: dict[str, bytes] = {}  # words, and what stands between blanks, often a word with its punctuation
    ends = np.zeros(tokenizer.get_vocab_size() + 1, bool)
    ends[[i for word, i in tokenizer.get_vocab().items() if word.endswith("</w>")]] = True

    def encoded(text: str) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def learn(words: list[str]) -> None:
        """Encode new words together; each ends with a token that can only end a word."""
        ids = encoded(" ".join(words))
        cuts = [0, *(4 * (np.flatnonzero(ends[ids]) + 1)).tolist()]
        if len(cuts) == len(words) + 1:
            known.update(zip(words, map(ids.tobytes().__getitem__, map(slice, cuts, cuts[1:]))))
        else:
            known.update((word, encoded(word).tobytes()) for word in words)

    def ids(text: str) -> bytes:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return encoded(text).tobytes()
        if "<|" in text or any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return encoded(text).tobytes()
        parts = text.lower().split()
        try:
            return b"".join(map(known.__getitem__, parts))
        except KeyError:
            if len(known) > CACHED_WORDS:
                known.clear()
            new = {part: split(part) for part in set(parts).difference(known)}
            missing = list({word for found in new.values() for word in found}.difference(known))
            for i in range(0, len(missing), 1000):
                learn(missing[i:i + 1000])
            known.update((part, b"".join(map(known.__getitem__, found))) for part, found in new.items() if len(found) > 1)
            return b"".join(map(known.__getitem__, parts))
    return ids


def tokenised_pieces(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of every document, cut into pieces of ``capacity`` tokens at most.

    A document's ids end with the separator 0, so an empty or null text is one piece of length 1. The
    tokenizer must lower-case its input, split it as ``WORD`` does and end words with ``</w>``.
    """
    definition = Path(tokenizer_path).read_text()
    rows = documents.select("doc_id", "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _word_ids(definition)
        for batch in batches:
            at, out = [], []
            for row, text in enumerate(batch.column("text")):
                ids = encode(text.as_py() or "") + SEPARATOR.to_bytes(4, "little")
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    cut = ids[start:start + 4 * capacity]
                    at.append(row)
                    out.append((piece, start // 4, len(cut) // 4, zlib.crc32(cut)))
            columns = np.array(out, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(at, pa.int64())), pa.array(columns[0].astype(np.int32)),
                 *map(pa.array, columns[1:])], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return rows.mapInArrow(run, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each piece: longest first, each into the fullest bin that has room."""
    bins, with_gap, gaps, opened = np.empty(len(lengths), np.int64), [[] for _ in range(capacity + 1)], 0, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = gaps >> length
        if fitting:
            gap = length + (fitting & -fitting).bit_length() - 1
            b = with_gap[gap].pop()
            if not with_gap[gap]:
                gaps &= ~(1 << gap)
        else:
            gap, b, opened = capacity, opened, opened + 1
        bins[i] = b
        if gap > length:
            with_gap[gap - length].append(b)
            gaps |= 1 << (gap - length)
    return bins


def sendable(pieces: list[int], lengths: np.ndarray) -> dict[int, tuple[int, ...]]:
    """One piece, or else two, for every total length that one or two of ``pieces`` have."""
    by_size: dict[int, tuple[int, ...]] = {}
    alike: dict[int, list[int]] = {}
    for i in pieces:
        by_size.setdefault(int(lengths[i]), (i,))
        alike.setdefault(int(lengths[i]), []).append(i)
    for a, b in combinations_with_replacement(alike, 2):
        if a != b or len(alike[a]) > 1:
            by_size.setdefault(a + b, (alike[a][0], alike[b][a == b]))
    return by_size


def emptied(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """``bins`` after a local search that empties the least filled bins while fewer bins are possible."""
    bins, least = bins.copy(), -(-int(lengths.sum()) // capacity)
    fill = np.bincount(bins, lengths).astype(np.int64)
    while (fill > 0).sum() > least:
        source = int(np.where(fill > 0, fill, capacity + 1).argmin())
        before = bins.copy(), fill.copy()
        while fill[source]:
            gap = capacity - fill[bins]
            there = np.flatnonzero((gap > 0) & (bins != source))
            own = np.flatnonzero(bins == source)
            room = np.where((fill > 0) & (np.arange(len(fill)) != source), capacity - fill, 0)
            best = (0, None, None, None)
            for size, sent in sendable(own.tolist(), lengths).items():
                if size > best[0] and room.max() >= size:
                    best = (size, sent, int(np.where(room >= size, room, capacity + 1).argmin()), None)
                carried = size - lengths[there]
                carried[(carried > gap[there])] = 0
                if len(there) and carried.max() > best[0]:
                    back = there[carried.argmax()]
                    best = (int(carried.max()), sent, int(bins[back]), back)
            carried, sent, target, back = best
            if not carried:
                break
            bins[list(sent)] = target
            if back is not None:
                bins[back] = source
            fill[target] += carried
            fill[source] -= carried
        if fill[source]:
            return before[0]
    return bins


def _pack_group(capacity: int):
    def run(key, pieces):
        pieces = pieces.sort_by([(c, "ascending") for c in ("length", "doc_id", "piece", "ids_crc32")])
        lengths = pieces["length"].to_numpy()
        bins = emptied(lengths, best_fit(lengths, capacity), capacity)
        order = np.argsort(bins, kind="stable")
        before = np.cumsum(lengths[order]) - lengths[order]
        first = np.r_[True, np.diff(bins[order]) > 0] if len(order) else np.empty(0, bool)
        offset = np.empty(len(bins), np.int64)
        offset[order] = before - np.maximum.accumulate(np.where(first, before, 0))
        pieces = pieces.drop_columns(["_group"])
        return (pieces.append_column("sequence_id", pa.array((key[0].as_py() << 32) + bins))
                .append_column("offset", pa.array(offset)))
    return run


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, group: int = GROUP) -> DataFrame:
    """Every piece of :func:`tokenised_pieces` with its ``sequence_id`` and ``offset`` in that sequence.

    Sequences are filled from 0 without gaps, with ``capacity`` tokens at most. Repeated rows are packed
    each for itself; other columns are not read; an empty table gives an empty result.
    """
    checkpoint_root(documents.sparkSession)
    pieces = tokenised_pieces(documents, tokenizer_path, capacity).checkpoint()
    groups = max(1, -(-pieces.count() // group))
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    schema = (f"doc_id {pieces.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, "
              "ids_crc32 long, sequence_id long, offset long")
    return dealt.groupBy("_group").applyInArrow(_pack_group(capacity), schema)


def run_pack_documents(spark, folder: str) -> DataFrame:
    """The documents table packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), default_tokenizer())
