"""A stored table of sums that a stream adds to; see :mod:`starlens.operators.folded_table` for how it is kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.operators.folded_table import FoldedTable


class SummedTable(FoldedTable):
    """The table at ``path``: ``keys`` (name to type) and summed ``measures`` (name to type)."""

    def __init__(self, spark: SparkSession, path: str, keys: dict[str, str], measures: dict[str, str]):
        super().__init__(spark, path, ", ".join(f"{name} {kind}" for name, kind in {**keys, **measures}.items()))
        self.keys, self.measures = keys, measures

    def folded(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*[F.sum(m).cast(kind).alias(m) for m, kind in self.measures.items()])
