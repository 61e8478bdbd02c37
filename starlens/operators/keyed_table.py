"""A keyed table maintained by appending batches (merge on read).

Each merged batch is stored as its own partition ``batch_id=<n>``; writing a batch
replaces only that partition (dynamic partition overwrite), so writing the same
batch twice, for example after a restart, leaves the table unchanged. Reading
resolves every key to its winning version: the greatest ordering value, later
batches winning ties. Appending never rewrites earlier data, so the cost of a
merge grows with the batch, not with the table; :func:`compact` folds the batches
into a single one when reads get slow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"


def write_batch(rows: DataFrame, table_path: str, batch_id: int) -> None:
    """Store ``rows`` as batch ``batch_id`` of the table, replacing an earlier write of that batch."""
    (rows.withColumn(BATCH, F.lit(int(batch_id)).cast("long")).hint("rebalance", BATCH).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(table_path))


def read_batches(spark: SparkSession, table_path: str, before: int | None = None) -> DataFrame:
    """All stored versions with their ``batch_id``; only batches below ``before`` when given."""
    df = spark.read.parquet(table_path)
    return df if before is None else df.where(F.col(BATCH) < F.lit(before))


def resolve_latest(versions: DataFrame, key: str | list[str], order_by: str) -> DataFrame:
    """One row per key: greatest ``order_by``, then greatest ``batch_id``; without ``batch_id``."""
    keys = [key] if isinstance(key, str) else list(key)
    ranked = versions.withColumn("__order", F.struct(F.col(order_by), F.col(BATCH)))
    others = [c for c in ranked.columns if c not in keys and c not in ("__order", BATCH)]
    packed = F.max(F.struct(F.col("__order"), *[F.col(c) for c in others])).alias("__v")
    out = ranked.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in others])


def read_latest(spark: SparkSession, table_path: str, key: str | list[str], order_by: str,
                before: int | None = None) -> DataFrame:
    """The table as of its latest merged batch (or of batches below ``before``)."""
    return resolve_latest(read_batches(spark, table_path, before), key, order_by)


def compact(spark: SparkSession, table_path: str, new_path: str, key: str | list[str], order_by: str,
            batch_id: int) -> None:
    """Write the resolved table into ``new_path`` as a single batch ``batch_id``."""
    write_batch(read_latest(spark, table_path, key, order_by), new_path, batch_id)
