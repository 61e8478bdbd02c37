"""What each text filter removes, in every order in which the filters can be applied.

Each document has a mask of the filters it fails, and only the number of documents for each mask
is needed to answer for any order. For each part of the corpus these counts stand in a decision
diagram: a level for each filter, a branch for passing and one for failing it, and at the end
the counts of the documents that took those branches. Equal subdiagrams are stored once. Exchanging two
neighbouring levels turns the diagram of one order into that of another, and a sequence of such
exchanges visits every order. In each, the path on which all filters pass tells what is kept
after each step, and the branches that leave it what is removed there.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.session import checkpoint_root

FILTERS = "ABCDE"
LEAST_WORDS = 50
LEAST_DISTINCT_PERCENT = 65
MOST_CAPITALS_PERCENT = 5
MARKUP = "[#$%&*|]"
STEP_SCHEMA = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
               "good_lost long, toxic_lost long, shapley long")


class Diagram:
    """A decision diagram over failure masks; ``root`` belongs to the filter order ``order``.

    A node is a pair of nodes, for passing and for failing the filter of its level; below the last level
    stand the counts, a tuple of numbers. Equal nodes are one object.
    """

    def __init__(self, counts: dict[int, tuple[int, ...]], filters: str):
        self.order, self.nodes, self.totals = filters, {}, {}
        none, ends = (0,) * len(next(iter(counts.values()))), {}

        def built(level: int, mask: int):
            if level == len(filters):
                end = counts.get(mask, none)
                return ends.setdefault(end, end)
            return self.node(built(level + 1, mask), built(level + 1, mask | 1 << level))
        self.root = built(0, 0)

    def node(self, passed, failed):
        """The one node with these branches."""
        node = self.nodes.setdefault((id(passed), id(failed)), (passed, failed))
        if id(node) not in self.totals:
            self.totals[id(node)] = tuple(map(sum, zip(self.total(passed), self.total(failed))))
        return node

    def total(self, node) -> tuple[int, ...]:
        """The counts of everything below a node."""
        return self.totals.get(id(node), node)

    def exchange(self, level: int) -> None:
        """Swap the filters of ``level`` and the next one; levels below keep their nodes."""
        def changed(node, depth: int):
            if depth:
                return self.node(changed(node[0], depth - 1), changed(node[1], depth - 1))
            (both, second), (first, neither) = node
            return self.node(self.node(both, first), self.node(second, neither))
        self.root = changed(self.root, level)
        self.order = self.order[:level] + self.order[level + 1] + self.order[level] + self.order[level + 2:]

    def steps(self) -> Iterator[tuple[str, tuple[int, ...], tuple[int, ...]]]:
        """``(filter, counts kept, counts removed)`` along the path on which all filters pass."""
        node = self.root
        for name in self.order:
            passed, failed = node
            yield name, self.total(passed), self.total(failed)
            node = passed


def adjacent_exchanges(count: int) -> Iterator[int]:
    """Levels to exchange with the next one so that every order of ``count`` filters comes up once, the first one included.

    The last filter moves through all places, and after each pass the others make one exchange of their own.
    """
    if count < 2:
        return
    inner = adjacent_exchanges(count - 1)
    for turn in range(factorial(count - 1)):
        yield from range(count - 2, -1, -1) if turn % 2 == 0 else range(count - 1)
        move = next(inner, None)
        if move is not None:
            yield move + (turn % 2 == 0)


def audited(counts: dict[int, tuple[int, ...]], filters: str = FILTERS) -> list[tuple]:
    """``(order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley)`` for all orders.

    ``counts`` has documents, good ones and toxic ones for each failure mask; bit ``i`` is the ``i``-th filter.
    """
    diagram, found = Diagram(counts, filters), []
    fails, alone, share = {}, {}, dict.fromkeys(filters, 0)
    for move in [None, *adjacent_exchanges(len(filters))]:
        if move is not None:
            diagram.exchange(move)
        for step, (name, kept, removed) in enumerate(diagram.steps(), 1):
            share[name] += removed[0]
            if step == 1:
                fails[name] = removed[0]
            if step == len(filters):
                alone[name] = removed[0]
            found.append((diagram.order, step, name, kept[0], removed))
    return [(order, step, kept, removed[0], fails[name] - removed[0], alone[name], removed[1], removed[2], share[name])
            for order, step, name, kept, removed in found]


def _audit_part(key, masks):
    columns = [masks[c].to_pylist() for c in ("mask", "documents", "good", "toxic")]
    rows = [(key[0].as_py(), *row) for row in audited({mask: tuple(counts) for mask, *counts in zip(*columns)})]
    fields = [f.split() for f in STEP_SCHEMA.split(", ")]
    types = {"string": pa.string(), "int": pa.int32(), "long": pa.int64()}
    return pa.table([pa.array(c, types[t]) for c, (_, t) in zip(zip(*rows), fields)], [n for n, _ in fields])


def text_failures(text: Column) -> Column:
    """Bits of the filters that judge a text by itself: few words, few distinct words, many capitals, markup characters."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    fails = [F.size(words) < LEAST_WORDS,
             F.size(F.array_distinct(words)) * 100 < F.size(words) * LEAST_DISTINCT_PERCENT,
             capitals * 100 > F.length(text) * MOST_CAPITALS_PERCENT, text.rlike(MARKUP)]
    return sum((fail.cast("int") * (1 << i) for i, fail in enumerate(fails)), F.lit(0))


def failure_masks(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, mask, documents, good, toxic``: the number of documents for each source and failure mask.

    The last filter, E, takes texts that a smaller id has too. All copies of a text share the other bits, so
    only one document of each text, that of the smallest id, has to be told apart from all the others.
    """
    checkpoint_root(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    each = (documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text_failures(text).alias("mask"),
                             F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"))
            .join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
            .groupBy("digest", "doc_id", "part", "mask", "good", "toxic").agg(F.count("*").alias("n")).checkpoint())
    # Rows that share the smallest id, if it is repeated, are all first; a null id comes before none and after none.
    first = (each.where("doc_id is not null").groupBy("digest", "doc_id")
             .agg(F.sort_array(F.collect_list(F.struct("part", "mask", "good", "toxic", "n"))).alias("rows"))
             .groupBy("digest").agg(F.min(F.struct("doc_id", "rows")).alias("least")).select(F.inline("least.rows")))
    first = first.unionByName(each.where("doc_id is null").select(first.columns))
    copied = 1 << FILTERS.index("E")
    rows = (each.select(*first.columns).withColumn("mask", F.col("mask") + copied)
            .unionByName(first).unionByName(first.withColumn("mask", F.col("mask") + copied).withColumn("n", -F.col("n"))))
    return rows.groupBy("part", "mask").agg(F.sum("n").alias("documents"), F.sum(F.col("n") * F.col("good")).alias("good"),
                                            F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


def filter_interactions(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, filter order and step: what the step's filter removes there and what is left.

    ``part`` is the source, empty for null. Filters, by letter: A fewer than 50 words; B fewer than 65 % distinct
    words; C more than 5 % capitals; D a markup character; E the text of a smaller id, removed or not. ``kept`` and
    ``removed`` count documents; ``redundant`` those that fail the filter but went before; ``unique_fails`` those
    that fail no other one; ``good_lost`` and ``toxic_lost`` the removed ones with that label; ``shapley`` is what the
    filter removes, summed over all orders. A null text counts as empty. Repeated rows count one by one; rows with a
    null id have no smaller or larger one. A repeated label counts if any of its rows has it. Other columns are not read; an
    empty table gives an empty result.
    """
    return failure_masks(documents, labels).groupBy("part").applyInArrow(_audit_part, STEP_SCHEMA)


def run_filter_interactions(spark, folder: str) -> DataFrame:
    """The audit of the documents table, with the labels table's marks."""
    return filter_interactions(*(spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels")))
