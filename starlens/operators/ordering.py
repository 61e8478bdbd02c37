"""Total ordering with 1-based positions, computed without a single-partition window.

The rows are range-partitioned and sorted on the ordering keys, then saved as a
checkpoint so the partition layout is fixed. Each partition's row count gives a
starting offset (a running sum over one row per partition), and a row's position
is its partition's offset plus its index inside the partition. Partition ids and
in-partition indexes come from ``monotonically_increasing_id``, whose upper bits
hold the partition id and lower 33 bits the record number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.session import checkpoint_root

_RECORD_BITS = 33


def sort_with_position(df: DataFrame, order: list[Column], position_col: str = "position",
                       num_partitions: int | None = None) -> DataFrame:
    """``df`` sorted by ``order`` with a 1-based ``position`` column, in position order.

    Reading the result's partitions in order (or its part files in name order) gives
    positions 1, 2, 3, ...; no second global sort is needed. ``order`` should be a total order (include a unique tie-break) for positions to
    be reproducible; rows equal on every ordering key are adjacent either way.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    tagged = sorted_df.withColumn("__mid", F.monotonically_increasing_id()).checkpoint(eager=True)

    part_id = F.shiftright(F.col("__mid"), _RECORD_BITS)
    counts = tagged.groupBy(part_id.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    running = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__n").over(running), F.lit(0)).alias("__offset"))

    local_index = F.col("__mid") - F.shiftleft(F.shiftright(F.col("__mid"), _RECORD_BITS), _RECORD_BITS)
    positioned = (tagged.join(F.broadcast(offsets), part_id == F.col("__part"))
                  .withColumn(position_col, (F.col("__offset") + local_index + 1).cast("long"))
                  .drop("__mid", "__part", "__offset"))
    # Partition i of the range partitioning holds the i-th range and the broadcast
    # join keeps it in place, so a sort inside each partition is enough: reading the
    # partitions (or the written part files) in order yields positions 1, 2, 3, ...
    return positioned.sortWithinPartitions(position_col)
