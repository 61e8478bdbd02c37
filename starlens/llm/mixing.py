"""Mixing sources to target weights by balanced sampling with the cube method.

Every source has a target number of words. Its documents are all taken the same whole
number of times, and the fraction that is left becomes each document's inclusion
probability for one more copy. The cube method turns those probabilities into 0 or 1
while it keeps two totals of the source unchanged: the expected number of words and the
expected number of documents. It takes three undecided documents at a time and moves
their probabilities along the direction that changes neither total until one of them is
decided. At most two documents of a group stay undecided.

Sources are cut into blocks of about ``BLOCK`` documents, decided in parallel; what the
blocks leave undecided is gathered into blocks again, until one block of the source is
left. Only there the last two documents are rounded, to the choice nearest the target, and
taken documents are exchanged for others while that comes nearer still. Decided documents
come along to fill that last block, so that the exchange has many to choose from.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.session import checkpoint_root

BLOCK = 8192
MOST_COPIES = 3
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weight: Column) -> DataFrame:
    """``sources`` (``_source, source_size, ...``) with each one's ``target``.

    The sum of all sizes is shared by ``weight``. A target stops at ``MOST_COPIES`` times the
    source's size and the excess goes to the others by weight: the common level of target per
    weight is found by taking the capped sources out in the order in which they reach their cap.
    The windows see one row per source.
    """
    full = MOST_COPIES * F.col("source_size")
    by_cap = Window.orderBy(full / F.col("_weight"), "_source")
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    filled = (sources.withColumn("_weight", weight)
              .withColumn("_capped", F.coalesce(F.sum(full).over(before), F.lit(0)))
              .withColumn("_open", F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0)))
              .withColumn("_level", (F.sum("source_size").over(everything) - F.col("_capped")) / F.col("_open")))
    level = F.max(F.when(full / F.col("_weight") >= F.col("_level"), F.col("_level"))).over(everything)
    return (filled.withColumn("target", F.least(full.cast("double"), level * F.col("_weight")))
            .drop("_weight", "_capped", "_open", "_level"))


def decide(sizes: np.ndarray, chances: np.ndarray, rng: np.random.Generator, land: bool) -> np.ndarray:
    """Inclusion chances moved to 0 or 1 with the sums of ``chances`` and ``sizes * chances`` kept.

    All but two at most are decided; with ``land`` the last ones are rounded to the choice whose
    word total is nearest.
    """
    chances = chances.astype(float).tolist()
    size = sizes.tolist()
    draws = rng.random(len(size)).tolist()
    held: list[int] = []
    for k in range(len(size)):
        if not 0.0 < chances[k] < 1.0:
            continue
        held.append(k)
        if len(held) < 3:
            continue
        a, b, c = held
        step = (float(size[c] - size[b]), float(size[a] - size[c]), float(size[b] - size[a]))
        if not any(step):
            step = (1.0, -1.0, 0.0)
        up = down = math.inf
        for i, u in zip(held, step):
            if u > 0:
                up, down = min(up, (1 - chances[i]) / u), min(down, chances[i] / u)
            elif u < 0:
                up, down = min(up, chances[i] / -u), min(down, (1 - chances[i]) / -u)
        move = up if draws[k] * (up + down) < down else -down
        for i, u in zip(held, step):
            moved = chances[i] + move * u
            chances[i] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
        held = [i for i in held if 0.0 < chances[i] < 1.0]
    if land and held:
        wanted = sum(chances[i] * size[i] for i in held)
        count = sum(chances[i] for i in held)
        choices = [[(n >> j) & 1 for j in range(len(held))] for n in range(1 << len(held))]
        best = min(choices, key=lambda c: (abs(sum(x * size[i] for x, i in zip(c, held)) - wanted), abs(sum(c) - count)))
        for i, x in zip(held, best):
            chances[i] = float(x)
        return _exchanged(sizes.astype(float), np.array(chances), wanted - sum(x * size[i] for x, i in zip(best, held)))
    return np.array(chances, dtype=float)


def _exchanged(sizes: np.ndarray, taken: np.ndarray, missing: float) -> np.ndarray:
    """``taken`` with documents exchanged, one for one, while that brings the words nearer by the ``missing`` ones.

    A document of no words stands for the empty place, so one can also be added or given back.
    """
    while abs(missing) >= 0.5:
        inside, outside = np.flatnonzero(taken == 1), np.flatnonzero(taken == 0)
        inside, outside = np.r_[inside, -1], np.r_[outside, -1]
        within, without = np.where(inside < 0, 0, sizes[inside]), np.where(outside < 0, 0, sizes[outside])
        order = np.argsort(without, kind="stable")
        outside, without = outside[order], without[order]
        wanted = within + missing
        right = np.searchsorted(without, wanted).clip(0, len(outside) - 1)
        left = (right - 1).clip(0)
        near = np.where(np.abs(without[left] - wanted) < np.abs(without[right] - wanted), left, right)
        off = np.abs(without[near] - wanted)
        best = int(off.argmin())
        if off[best] >= abs(missing):
            break
        missing += within[best] - without[near[best]]
        for i, now in ((inside[best], 0), (outside[near[best]], 1)):
            if i >= 0:
                taken[i] = now
    return taken


def _decide_block(seed: int):
    """Decides a block. ``_going_on`` says how many of its rows may go on, and afterwards is 0 for those that do not."""
    def run(key, block):
        block = block.sort_by([("_order", "ascending"), ("doc_id", "ascending"), ("size", "ascending")])
        rng = np.random.default_rng([seed, zlib.crc32(key[0].as_py().encode()), key[1].as_py()])
        most = block["_going_on"][0].as_py()
        chances = decide(block["size"].to_numpy(), block["_chance"].to_numpy(), rng, land=most == 0)
        undecided_first = np.argsort((chances == 0) | (chances == 1), kind="stable")
        going_on = np.zeros(len(chances), np.int64)
        going_on[undecided_first[:most]] = most
        for name, values in (("_chance", chances), ("_going_on", going_on)):
            block = block.set_column(block.schema.get_field_index(name), name, pa.array(values))
        return block
    return run


def mix_sources(documents: DataFrame, seed: int = 29, block: int = BLOCK) -> DataFrame:
    """``doc_id, size, source_size, target, copies`` for every row of ``documents``.

    ``size`` counts the text's words (null text: 0). Sources in code point order, null last, weigh
    1, 2, 3, 1, ...; ``target`` is the source's share of all words and ``copies`` says how often the
    mix takes the row, from 0 to ``MOST_COPIES``. A source without words has the target 0 and no
    copies. Repeated rows are decided one by one; other columns are not read; an empty table gives
    an empty result. The same rows and seed give the same mix.
    """
    checkpoint_root(documents.sparkSession)
    sized = documents.select(
        "doc_id", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("_order")).checkpoint()
    totals = sized.groupBy("_source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_rows"))
    place = F.row_number().over(Window.orderBy((F.col("_source") == "").cast("int"), "_source"))
    targets = source_targets(totals.withColumn("_place", place), (F.col("_place") - 1) % 3 + 1).drop("_place")
    ratio = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(MOST_COPIES))))
    drawn = (sized.join(targets, "_source").withColumn("_ratio", F.coalesce(ratio, F.lit(0.0)))
             .withColumn("_whole", F.floor("_ratio")).withColumn("_chance", F.col("_ratio") - F.col("_whole"))
             .drop("_ratio"))
    largest = totals.agg(F.max("_rows")).first()[0] or 0
    decided, blocks = None, F.ceil(F.col("_rows") / block)
    # A source lands in the round in which it has one block. Before, each block sends on its two
    # undecided rows at most, and as many decided ones as the source's last block has room for.
    going_on = F.when(blocks > 1, F.greatest(F.lit(2), F.floor(block / blocks))).otherwise(0).cast("long")
    while True:
        ready = drawn.withColumn("_block", F.pmod("_order", blocks)).withColumn("_going_on", going_on)
        moved = (ready.repartition("_source", "_block").groupBy("_source", "_block")
                 .applyInArrow(_decide_block(seed), schema=ready.schema)
                 .drop("_block").checkpoint())
        done = moved.where("_going_on = 0")
        decided = done if decided is None else decided.unionByName(done)
        if largest <= block:
            break
        drawn = moved.where("_going_on > 0").withColumn("_rows", F.col("_going_on") * blocks)
        count = math.ceil(largest / block)
        largest = count * max(2, block // count)
    return decided.select("doc_id", "size", "source_size", "target",
                          (F.col("_whole") + F.col("_chance")).cast("int").alias("copies"))


def run_mix_sources(spark, folder: str) -> DataFrame:
    """The mix of the documents table, as the words taken from each document."""
    mixed = mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).cast("long").alias("taken"), "copies")
