"""Near-duplicate documents by weighted Jaccard similarity of their word shingles.

A document is the multiset of its runs of five lower-cased words. Its signature comes from
Poisson processes (BagMinHash): each shingle has one process for every interval [0,1),
[1,2), [2,4), [4,8), ... of weights, with a rate equal to the interval's size. Each point has
a time, a place in its interval and one of the signature's components. Points placed below
the shingle's count take part and the earliest one of each component is kept, so two
signatures agree in a component with a probability equal to the weighted Jaccard similarity.
Few points are needed, however long the document: only the earliest matter.

Signatures are cut into bands. Documents sharing a band are candidates, and the exact overlap
of their multisets decides. Exact copies count as one document. Within a band's bucket all are
first compared with one member. Those still outside the bucket's largest class are then compared
with another member of it, and only what remains apart after that is compared pair by pair. Most of
those pairs are ruled out in the join by a parity sketch: the parities of a text's shingle counts
in ``CELLS`` cells. Two texts differ in at least as many shingles as their sketches do in bits, so
no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.llm.textarrays import mixed, span_hashes, text_chunks, words
from starlens.session import work_folder

SHINGLE = 5
SIMILAR = 0.8
BANDS, ROWS = 25, 5
COMPONENTS = BANDS * ROWS
CELLS = 512
RUN_BYTES = 1 << 18  # text whose shingles are held at a time
POINTS = 1 << 14  # points drawn at a time, if no more shingles than that go on
ID_CELLS = 1 << 25  # of the bitmap that keeps rows nobody asked for out of shuffles: 4 MB
PIVOTS = 2  # members of a bucket's largest class that the others are compared with before all pairs are

_SEPARATOR = np.ones(256, bool)
_SEPARATOR[list(b"0123456789abcdefghijklmnopqrstuvwxyz")] = False
_SEPARATOR[128:] = False


def shingle_counts(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """``(first row, rows, row, shingle, count)`` for runs of texts: their distinct shingles and how often each occurs.

    A text of one to four words is a single shingle; one without words has none.
    """
    for first, data, offsets in text_chunks(pc.utf8_lower(texts), RUN_BYTES):
        starts, ends = words(data, _SEPARATOR)
        hashes = span_hashes(data, starts, ends)
        row = np.searchsorted(offsets, starts, side="right") - 1
        count = np.bincount(row, minlength=len(offsets) - 1)
        begin = np.cumsum(count) - count
        at = np.flatnonzero((np.arange(len(row)) == begin[row]) | (np.arange(len(row)) <= (begin + count)[row] - SHINGLE))
        shingle = np.zeros(len(at), np.uint64)
        for i in range(SHINGLE):
            word = np.minimum(at + i, len(row) - 1)
            inside = (at + i < len(row)) & (row[word] == row[at])
            shingle = mixed(shingle * np.uint64(31) + np.where(inside, hashes[word], np.uint64(i)))
        key = shingle ^ mixed(row[at].astype(np.uint64) + np.uint64(1))
        _, index, times = np.unique(key, return_index=True, return_counts=True)
        yield first, len(offsets) - 1, row[at][index], shingle[index], times


def _uniform(seeds: np.ndarray, salt: int) -> np.ndarray:
    return ((mixed(seeds + np.uint64(salt)) >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53


def signatures(rows: int, row: np.ndarray, shingle: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The times of each text's earliest points, a column for each component; infinite without shingles."""
    out = np.full(rows * COMPONENTS, np.inf)
    weight = np.bincount(row, count, minlength=rows)
    limit = COMPONENTS * (np.log(COMPONENTS) + 6) / np.maximum(weight, 1)
    pending = weight > 0
    while pending.any():
        level, low = 0, 0
        while True:
            mine = np.flatnonzero(pending[row] & (count > low))
            if not len(mine):
                break
            size, owner = max(low, 1), row[mine]
            seeds, most = mixed(shingle[mine] + np.uint64(level)), count[mine]
            time, drawn = np.zeros(len(mine)), 0
            while len(seeds):
                # The fewer shingles go on, the more points of each are drawn at a time.
                points = max(1, POINTS // len(seeds))
                nth = np.arange(drawn, drawn + points, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                point = mixed(seeds[:, None] + nth)
                gaps = -np.log(_uniform(point, 1)) / size
                gaps[:, 0] += time
                times = np.cumsum(gaps, axis=1)  # adds in order, so a shingle's times are the same in every text
                taking = (times <= limit[owner][:, None]) & (low + np.floor(_uniform(point, 2) * size) < most[:, None])
                component = (mixed(point[taking] + np.uint64(3)) % np.uint64(COMPONENTS)).astype(np.int64)
                np.minimum.at(out, np.repeat(owner, taking.sum(1)) * COMPONENTS + component, times[taking])
                going = times[:, -1] <= limit[owner]
                seeds, owner, most, time = seeds[going], owner[going], most[going], times[going, -1]
                drawn += points
            level, low = level + 1, max(1, 2 * low)
        pending &= np.isinf(out.reshape(rows, -1)).any(1)
        limit[pending] *= 2
    return out.reshape(rows, COMPONENTS)


def _banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's band keys."""
    for batch in batches:
        bands = np.zeros((batch.num_rows, BANDS), np.uint64)
        for first, rows, row, shingle, count in shingle_counts(batch.column("text")):
            parts = signatures(rows, row, shingle, count).view(np.uint64).reshape(rows, BANDS, ROWS)
            key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (rows, BANDS)).copy()
            for i in range(ROWS):
                key = mixed(key * np.uint64(31) + parts[:, :, i])
            bands[first:first + rows] = key
        at = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * BANDS)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.ListArray.from_arrays(at, pa.array(bands.ravel().view(np.int64)))],
            ["doc_id", "bands"])


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's multiset as sorted hashes of (shingle, occurrence), and the parities of their number in each cell."""
    for batch in batches:
        out, sketches = [], []
        for _, rows, row, shingle, count in shingle_counts(batch.column("text")):
            nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            element, owner = mixed(np.repeat(shingle, count) + nth.astype(np.uint64)), np.repeat(row, count)
            order = np.lexsort((element, owner))
            cuts = np.searchsorted(owner[order], np.arange(1, rows))
            for mine in np.split(element[order], cuts):
                out.append(mine.tobytes())
                cells = np.bincount((mine % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
                sketches.append(np.packbits((cells & 1).astype(bool)).view(np.int64))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out, pa.binary()), pa.array(sketches, pa.list_(pa.int64()))],
                                         ["doc_id", "elements", "parity"])


def least_difference(a: str, b: str) -> Column:
    """The number of bits in which two parity sketches differ."""
    return reduce(Column.__add__, [F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(CELLS // 64)])


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Elements as arrays of numbers."""
    for batch in batches:
        lists = [np.frombuffer(x.as_py(), np.int64) for x in batch.column("elements")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lists, pa.list_(pa.int64()))], ["doc_id", "elements"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for a, b in zip(batch.column("a_elements"), batch.column("b_elements")):
            a, b = (np.frombuffer(x.as_py(), np.uint64) for x in (a, b))
            short = min(len(a), len(b))
            common = len(np.intersect1d(a, b, assume_unique=True)) if short >= SIMILAR * max(len(a), len(b)) else 0
            keep.append(common >= SIMILAR * (len(a) + len(b) - common) and short > 0)
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def may_be_similar(difference: Column) -> Column:
    """Whether texts of ``n`` and ``m`` elements that differ in at least ``difference`` of them can reach ``SIMILAR``."""
    return (1 + SIMILAR) * difference <= (1 - SIMILAR) * (F.col("n") + F.col("m")) + 1e-6


def saved(rows: DataFrame) -> DataFrame:
    """``rows`` from a table of their own in the shared folder.

    Unlike a checkpoint, a table tells its size: Spark reads a small one in few tasks and joins it without a shuffle.
    """
    spark = rows.sparkSession
    path = work_folder(spark, "near-duplicates")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def likely(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` without nearly all whose ``doc_id`` isn't in ``ids``; a join with ``ids`` settles the rest.

    Joining large texts shuffles all of them, however few are wanted. A bitmap of hashed ids, whose size is bounded, drops
    the others where they are read.
    """
    cell = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(ID_CELLS))
    bucket, place = F.bitmap_bucket_number(cell), F.bitmap_bit_position(cell)
    marks = ids.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(place).alias("marks"))
    byte = F.conv(F.hex(F.substring(F.col("marks"), (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (rows.join(F.broadcast(marks), bucket == F.col("bucket"))
            .where(F.getbit(byte, (place % 8).cast("int")) == 1).select(*rows.columns))


def with_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` whose ``doc_id`` is in ``ids``, which has none twice.

    This isn't a semi-join, because Spark would run that first, and so shuffle all rows.
    """
    return likely(rows, ids).join(ids, "doc_id")


def linked_classes(links: DataFrame) -> DataFrame:
    """``doc_id, class_id`` of all documents in ``links`` (``a, b``): the smallest id each can be reached from.

    Every round takes the smallest class among a document and its neighbours, then that class's own class.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().transform(saved)
    classes = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("c")).transform(saved)
    while True:
        seen = both.join(classes.select(F.col("a").alias("b"), F.col("c").alias("near")), "b").groupBy("a").agg(F.min("near").alias("near"))
        lower = classes.join(seen, "a").select("a", F.col("c").alias("old"), F.least("c", "near").alias("c"))
        jump = classes.select(F.col("a").alias("c"), F.col("c").alias("far"))
        moved = lower.join(jump, "c", "left").select("a", "old", F.least("c", F.coalesce("far", "c")).alias("c")).transform(saved)
        classes = moved.select("a", "c")
        if moved.where("c < old").isEmpty():
            return classes.select(F.col("a").alias("doc_id"), F.col("c").alias("class_id"))


def shared_elements(elements: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc_id, n, shared`` for the documents in ``ids``: how many elements each has, and how many of them another one has too.

    Two documents have at most the smaller ``shared`` in common, which rules out most pairs of copies with edits of their own.
    """
    each = with_ids(elements.select("doc_id", "elements"), ids).mapInArrow(_listed, "doc_id long, elements array<long>").select("doc_id", F.explode("elements").alias("element"))
    alone = (each.groupBy("element").agg(F.count("*").alias("documents"), F.min("doc_id").alias("doc_id")).where("documents = 1")
             .groupBy("doc_id").agg(F.count("*").alias("alone")))
    sizes = elements.select("doc_id", (F.octet_length("elements") / 8).cast("long").alias("n")).join(ids, "doc_id", "left_semi")
    return (sizes.join(alone, "doc_id", "left")
            .select("doc_id", "n", (F.col("n") - F.coalesce("alone", F.lit(0))).alias("shared")))


def mixed_buckets(members: DataFrame, classes: DataFrame, attempt: int) -> DataFrame:
    """Members of the buckets that hold several classes, with the largest class (``main``) and one document of it (``pivot``).

    The pivot is a member that meets many others in its buckets (``reach``), which a text does from which the others were
    edited. Every ``attempt`` picks another one.
    """
    central = F.col("reach") * (F.pmod(F.xxhash64("doc_id", F.lit(attempt)), F.lit(1000)) if attempt else 1)
    placed = members.join(classes, "doc_id")
    sizes = placed.groupBy("band", "class_id").agg(
        F.count("*").alias("n"), F.max_by("doc_id", F.struct(central, "doc_id")).alias("pivot"))
    largest = (sizes.groupBy("band").agg(F.max(F.struct("n", -F.col("class_id"), "class_id", "pivot")).alias("top"), F.count("*").alias("k"))
               .where("k > 1").select("band", F.col("top.class_id").alias("main"), F.col("top.pivot").alias("pivot")))
    return placed.join(largest, "band")


def nearest_pivots(pairs: DataFrame, elements: DataFrame) -> DataFrame:
    """``a, b``: for each ``doc_id`` (``b``) the ``pivot`` whose parity sketch is nearest, if the two can be similar at all.

    Pivots only join classes early, so one for each document is enough.
    """
    sketches = elements.select("doc_id", "parity", (F.octet_length("elements") / 8).alias("n"))
    other = sketches.select(F.col("doc_id").alias("pivot"), F.col("parity").alias("parities"), F.col("n").alias("m"))
    return (pairs.join(sketches, "doc_id").join(other, "pivot").withColumn("off", least_difference("parity", "parities"))
            .where(may_be_similar(F.col("off"))).groupBy("doc_id").agg(F.min_by("pivot", F.struct("off", "pivot")).alias("a"))
            .select("a", F.col("doc_id").alias("b")))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id, class_id`` for every row of ``documents``.

    Documents are linked if their shingle multisets have a weighted Jaccard similarity of at least
    ``SIMILAR``, and linked documents share a class, named by its smallest id. Equal texts always share
    one; null counts as empty. A document without links is its own class. A row with a null id
    takes the class of equal texts, or null. Repeated rows stay.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    copies = rows.select("doc_id", F.md5(F.col("text").cast("binary")).alias("digest")).transform(saved)
    # Saved, so that adaptive execution can split the rows of a very frequent text among tasks.
    firsts = (copies.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
              .select("digest", "first").transform(saved))
    copies = copies.join(firsts, "digest", "left").select("doc_id", F.coalesce("first", "doc_id").alias("copy_of")).transform(saved)
    signed = rows.where("doc_id is not null").mapInArrow(_banded, "doc_id long, bands array<long>")
    single = copies.where("doc_id = copy_of").select("doc_id").distinct()
    bands = signed.join(single, "doc_id", "left_semi").select("doc_id", F.explode("bands").alias("band")).distinct()
    crowded = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = bands.join(crowded, "band").transform(saved)
    members = members.select("band", "doc_id").join(members.groupBy("doc_id").agg(F.sum("n").alias("reach")), "doc_id").transform(saved)
    elements = (with_ids(rows, members.select("doc_id").distinct()).dropDuplicates(["doc_id"])
                .mapInArrow(_elements, "doc_id long, elements binary, parity array<long>").transform(saved))

    def verified(pairs: DataFrame) -> DataFrame:
        pairs = both = pairs.transform(saved)
        for side in "ab":
            wanted = likely(elements.select("doc_id", "elements"), pairs.select(F.col(side).alias("doc_id")))
            both = both.join(wanted.select(F.col("doc_id").alias(side), F.col("elements").alias(f"{side}_elements")), side)
        return both.select("a", "b", "a_elements", "b_elements").mapInArrow(_similar, "a long, b long")

    classes = elements.select("doc_id", F.col("doc_id").alias("class_id"))
    links = classes.select(F.col("doc_id").alias("a"), F.col("class_id").alias("b")).where("a <> b")
    for attempt in range(PIVOTS):
        others = mixed_buckets(members, classes, attempt).where("class_id <> main").select("pivot", "doc_id").distinct()
        links = links.unionByName(verified(nearest_pivots(others, elements))).transform(saved)
        classes = members.select("doc_id").distinct().join(linked_classes(links), "doc_id", "left").select(
            "doc_id", F.coalesce("class_id", "doc_id").alias("class_id")).transform(saved)
    left = mixed_buckets(members, classes, PIVOTS).transform(saved)
    left = (left.join(shared_elements(elements, left.select("doc_id").distinct()), "doc_id")
            .join(elements.select("doc_id", "parity"), "doc_id"))
    minor = left.where("class_id <> main").select(
        "band", F.col("doc_id").alias("b"), F.col("class_id").alias("other"), F.col("n").alias("m"), F.col("shared").alias("also"),
        F.col("parity").alias("parities"))
    common = F.least("shared", "also")
    pairs = (left.join(minor, (left.band == minor.band) & (F.col("class_id") != F.col("other"))
                       & (common >= SIMILAR * (F.col("n") + F.col("m") - common))
                       & may_be_similar(least_difference("parity", "parities")))
             .select(F.least("doc_id", "b").alias("a"), F.greatest("doc_id", "b").alias("b")).distinct())
    classes = linked_classes(links.unionByName(verified(pairs)).transform(saved))
    return (copies.join(classes.withColumnRenamed("doc_id", "copy_of"), "copy_of", "left")
            .select("doc_id", F.coalesce("class_id", "copy_of").alias("class_id")))


def run_near_duplicates(spark, folder: str) -> DataFrame:
    """The near-duplicate class of every document of the documents table."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
