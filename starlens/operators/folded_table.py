"""A stored table that a stream adds batches to and that is compacted in place while it is read.

Each batch is a folder of its own with one row per key, and reading folds the folders together: sums are added up
(:class:`starlens.operators.summed_table.SummedTable`), versions give way to the latest (:class:`LatestTable`). Which
folders count is said by the highest numbered file under ``versions``. It is written aside and renamed into place, so
readers go from one state to the next in a single step: a batch or compaction that stops halfway leaves only a folder
that no version names. One writer at a time; any number of readers.

Folders have levels. A batch starts at level 0, and ``compact(fan)`` folds a level of ``fan`` folders into one of the next
level, so a row is rewritten once per level however long the stream runs, not once per compaction.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from starlens.operators.dedupe import latest_per_key
from starlens.session import delete_path, list_names, read_marker, rename_path, write_marker


class FoldedTable:
    """The table at ``path`` with the columns of ``schema``; subclasses say how rows of one key become one."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema
        self._written: set[str] = set()  # folders written by this object, the only ones it ever removes
        self._replaced: list[tuple[int, str]] = []

    def folded(self, rows: DataFrame) -> DataFrame:
        """One row per key; folding parts first and then their results gives the same as folding all at once."""
        raise NotImplementedError

    def _state(self) -> tuple[int, dict]:
        versions = [int(n) for n in list_names(self.spark, f"{self.path}/versions") if n.isdigit()]
        if not versions:
            return 0, {"last_batch": -1, "parts": []}
        return max(versions), json.loads(read_marker(self.spark, f"{self.path}/versions/{max(versions)}"))

    def _publish(self, version: int, state: dict) -> None:
        aside = f"{self.path}/pending/{uuid.uuid4().hex}"
        write_marker(self.spark, aside, json.dumps(state))
        if not rename_path(self.spark, aside, f"{self.path}/versions/{version}"):
            raise RuntimeError(f"version {version} of {self.path} could not be put in place; is there another writer?")

    def _write(self, rows: DataFrame, level: int) -> str:
        name = f"{level}-{uuid.uuid4().hex}"
        self.folded(rows).write.parquet(f"{self.path}/parts/{name}")
        self._written.add(name)
        return name

    def _rows(self, parts: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/parts/{p}" for p in parts])

    def parts(self) -> list[str]:
        """The folders in use."""
        return self._state()[1]["parts"]

    def add(self, rows: DataFrame, batch_id: int) -> bool:
        """Add a batch. One that was added before, such as a batch replayed after a restart, changes nothing and gives False."""
        version, state = self._state()
        if batch_id <= state["last_batch"]:
            return False
        self._publish(version + 1, {"last_batch": batch_id, "parts": [*state["parts"], self._write(rows, 0)]})
        return True

    def read(self) -> DataFrame:
        """The content after all finished batches.

        What it returns stays readable until the second full compaction after it, or for ``fan`` more batches if levels are folded.
        """
        parts = self.parts()
        return self.folded(self._rows(parts)) if parts else self.spark.createDataFrame([], self.schema)

    def compact(self, fan: int | None = None) -> None:
        """Fold all folders into one or, given ``fan``, those of the lowest level that has as many.

        Also removes folders that were replaced earlier and written by this object; those of earlier runs stay on disk unused.
        """
        version, state = self._state()
        levels: dict[int, list[str]] = {}
        for part in state["parts"]:
            levels.setdefault(int(part.split("-")[0]), []).append(part)
        full = [level for level, parts in levels.items() if len(parts) >= fan] if fan else [max(levels, default=0)]
        chosen = (levels[min(full)] if fan else state["parts"]) if full else []
        if len(chosen) < 2:
            return
        kept = [p for p in state["parts"] if p not in chosen]
        self._publish(version + 1, {**state, "parts": [*kept, self._write(self._rows(chosen), min(full) + 1)]})
        expired = [(batch, part) for batch, part in self._replaced if batch < state["last_batch"] - (fan or 0)]
        for _, part in expired:
            delete_path(self.spark, f"{self.path}/parts/{part}")
        self._replaced = [r for r in self._replaced if r not in expired] + [
            (state["last_batch"], p) for p in chosen if p in self._written]


class LatestTable(FoldedTable):
    """One row per key: the one with the greatest ``order_by``, then the greatest other columns."""

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: list[str], order_by: str):
        super().__init__(spark, path, schema)
        self.keys, self.order_by = keys, order_by

    def folded(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, self.keys, self.order_by)
