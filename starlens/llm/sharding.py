"""Shards that all have the source mixture of the whole corpus.

Rows of every source are put into a seeded random order. A row's fractional rank is
its place in that order divided by the source's row count, so sorting all rows by
fractional rank interleaves the sources in proportion. Cutting the sorted rows into
equal stretches gives shards whose row counts differ by one at most and whose share of
each source is that of the corpus, to within a row or two.

Places are counted without sorting a source, or the corpus, in one task: rows fall into
``RANGES`` ranges of their sort key, each range is numbered by itself, and the counts of
the ranges before it give its first place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.session import checkpoint_root

RANGE_BITS = 12
RANGES = 1 << RANGE_BITS


def _places(rows: DataFrame, group: list[str], key_range: Column, order: list[str], place: str, total: str) -> DataFrame:
    """``rows`` with each one's place (from 0) in its group by ``order``, and the group's row count.

    ``key_range`` must grow with ``order``. The offsets hold one row per group and range.
    """
    ranged = rows.withColumn("_range", key_range)
    counts = ranged.groupBy(*group, "_range").agg(F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(*group)
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
                            F.sum("_n").over(whole).alias(total))
    within = Window.partitionBy(*group, "_range").orderBy(*order)
    numbered = ranged.withColumn("_row", F.row_number().over(within) - 1)
    return (numbered.join(offsets, [*group, "_range"])
            .withColumn(place, (F.col("_before") + F.col("_row")).cast("long")).drop("_range", "_before", "_row"))


def interleaved_shards(documents: DataFrame, shards: int = 8, seed: int = 17) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``documents``.

    ``size`` is the text's UTF-8 bytes plus one, ``slot`` the place in the shard from 0. A
    null text counts as empty; rows with a null source are a source of their own; repeated
    rows each get a slot; other columns are not read. With fewer rows than shards some
    shards stay empty. The same rows and seed give the same shards.
    """
    checkpoint_root(documents.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select(
        "doc_id", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_source"),
        (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 1).alias("_shuffled")).checkpoint()
    ranked = _places(rows, ["_source"], F.shiftright("_shuffled", 63 - RANGE_BITS),
                     ["_shuffled", "doc_id", "text_crc32", "size"], "_place", "_source_rows")
    ranked = ranked.withColumn("_fraction", (F.col("_place") + 0.5) / F.col("_source_rows")).checkpoint()
    ordered = _places(ranked.withColumn("_all", F.lit(0)), ["_all"], F.floor(F.col("_fraction") * RANGES),
                      ["_fraction", "_source", "_place"], "_position", "_rows")
    shard = F.expr(f"_position * {shards} div _rows")
    return ordered.withColumn("_shard", shard).select(
        "doc_id", "size", "text_crc32", F.col("_shard").cast("int").alias("shard"),
        F.expr(f"_position - (_shard * _rows + {shards - 1}) div {shards}").alias("slot"))


def run_interleaved_shards(spark, folder: str) -> DataFrame:
    """Eight shards of the documents table with equal row counts (the ``rows`` law)."""
    placed = interleaved_shards(spark.read.parquet(f"{folder}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
