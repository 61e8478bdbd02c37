"""Structured Streaming jobs that keep the batch reports current as rows arrive.

Every job takes a streaming DataFrame (see :mod:`starlens.streaming.sources`), a
sink folder and a checkpoint folder, and returns the started query. Exactly-once
results rest on two things: the checkpoint records which input files belong to
each micro-batch, so a restarted query replays an unfinished batch with the same
rows; and every sink knows its batches, so a replay never adds a row twice. Sinks
with one row per key are compacted as they grow (:mod:`starlens.operators.folded_table`);
those that only collect rows have a partition for each batch. Stateful jobs keep
their state in the checkpoint.

Use ``trigger={"availableNow": True}`` to process what has landed and stop, or
``{"processingTime": "1 minute"}`` for a continuously running job.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starlens.functions.columns import MICROS_PER_DAY, MICROS_PER_HOUR, lag_micros
from starlens.functions.text import clean_words
from starlens.operators.folded_table import FoldedTable, LatestTable
from starlens.operators.keyed_table import BATCH, read_batches, write_batch
from starlens.operators.summed_table import SummedTable
from starlens.plans.snapshots import SNAPSHOT_KEYS
from starlens.schemas import CONVERSION_FACTS
from starlens.session import state_on_disk
from starlens.sources.feeds import accepted_conversions, classify_conversion_lines, rejected_lines
from starlens.sources.text import number_lines

DEFAULT_TRIGGER = {"availableNow": True}
FAN = 8  # batches of a sink that are folded into one, and so on for what comes of that
MERCHANT_DAY = {"merchant_id": "bigint", "date_id": "int"}


def _start(stream: DataFrame, checkpoint: str, trigger: dict | None, batch_fn=None, mode: str = "append",
           name: str | None = None) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or DEFAULT_TRIGGER))
    with state_on_disk(stream.sparkSession):
        return writer.foreachBatch(batch_fn).start()


def _keep(table: FoldedTable, rows: DataFrame, batch_id: int) -> None:
    """Add a micro-batch to its sink, and fold the sink's batches together as they become many."""
    if not table.add(rows, batch_id):
        # A replayed batch is stored already, but Spark only saves the state behind rows that are read.
        rows.write.format("noop").mode("overwrite").save()
    table.compact(FAN)


# ------------------------------------------------------------ conversion dedup


def _deduplicated(spark: SparkSession, sink: str) -> LatestTable:
    return LatestTable(spark, sink, CONVERSION_FACTS, ["conversion_id"], "ingest_ts")


def start_conversion_dedup(stream: DataFrame, sink: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Keep one row per ``conversion_id`` (latest ``ingest_ts``) in ``sink``; read it with :func:`read_deduplicated`."""
    table = _deduplicated(stream.sparkSession, sink)
    return _start(stream, checkpoint, trigger, partial(_keep, table))


def read_deduplicated(spark: SparkSession, sink: str) -> DataFrame:
    return _deduplicated(spark, sink).read()


# ------------------------------------------------------ merchant daily arrivals


def merchant_arrivals_table(spark: SparkSession, path: str) -> SummedTable:
    """Rows delivered and their value for each merchant and event day."""
    return SummedTable(spark, path, MERCHANT_DAY, {"row_count": "bigint", "revenue": "decimal(28,2)"})


def start_merchant_arrivals(stream: DataFrame, table: SummedTable, checkpoint: str, compact_every: int = 24,
                            trigger: dict | None = None) -> StreamingQuery:
    """Add every delivered conversion row to ``table``, and compact it after each ``compact_every`` batches."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        table.add(batch.select("merchant_id", "date_id", F.lit(1).alias("row_count"), F.col("conversion_value").alias("revenue")), batch_id)
        if (batch_id + 1) % compact_every == 0:
            table.compact()

    return _start(stream, checkpoint, trigger, merge)


# ----------------------------------------------------- merchant daily revenue


def _merchant_days(spark: SparkSession, sink: str) -> SummedTable:
    return SummedTable(spark, sink, MERCHANT_DAY, {"revenue": "decimal(28,2)", "conversions": "bigint", "valued": "bigint"})


def start_merchant_daily_revenue(stream: DataFrame, sink: str, checkpoint: str,
                                 trigger: dict | None = None) -> StreamingQuery:
    """Keep revenue and conversions per merchant and event day over the latest version of each conversion.

    Spark keeps the versions of every conversion as state, each with the time of the micro-batch that brought it, so a
    micro-batch only touches the conversions in it. Its latest version is added to its merchant's day, and the latest of all
    earlier micro-batches is taken away, wherever that was booked. A replayed micro-batch keeps its time.
    Days are event days, so a row arriving months late still lands on its day. Read the totals with
    :func:`read_merchant_daily_revenue`.
    """
    now = F.unix_micros(F.current_timestamp()).alias("now")
    arrivals = stream.select("conversion_id", F.coalesce(F.unix_micros("ingest_ts"), F.lit(-2**63)).alias("arrived"),
                             F.to_json(F.struct("merchant_id", "date_id", "conversion_value")).alias("version"), now)
    versions = arrivals.groupBy("conversion_id").agg(F.collect_set(F.struct("arrived", "version", "now")).alias("seen"))
    booked = versions.select("seen", now).select(F.explode(F.array(
        F.struct(F.array_max("seen")["version"].alias("version"), F.lit(1).alias("sign")),
        F.struct(F.array_max(F.filter("seen", lambda v: v["now"] != F.col("now")))["version"].alias("version"), F.lit(-1).alias("sign")))).alias("b"))
    changes = (booked.where("b.version IS NOT NULL")
               .select(F.from_json("b.version", "merchant_id bigint, date_id int, conversion_value decimal(18,2)").alias("v"), "b.sign")
               .select("v.merchant_id", "v.date_id", (F.col("v.conversion_value") * F.col("sign")).alias("revenue"),
                       F.col("sign").alias("conversions"), F.when(F.col("v.conversion_value").isNull(), 0).otherwise(F.col("sign")).alias("valued")))
    return _start(changes, checkpoint, trigger, partial(_keep, _merchant_days(stream.sparkSession, sink)), mode="update")


def read_merchant_daily_revenue(spark: SparkSession, sink: str) -> DataFrame:
    """Current revenue and conversions per merchant and event day; revenue is null where no conversion has a value."""
    return _merchant_days(spark, sink).read().where("conversions > 0").select(
        "merchant_id", "date_id", F.when(F.col("valued") > 0, F.col("revenue")).alias("revenue"), "conversions")


# --------------------------------------------------------- snapshot maintenance


def _snapshot_totals(spark: SparkSession, sink: str) -> LatestTable:
    return LatestTable(spark, sink, "date_id int, campaign_id bigint, category_id bigint, merchant_id bigint, "
                       "total_revenue decimal(28,2), total_conversions bigint, batch_id bigint", SNAPSHOT_KEYS, BATCH)


def start_snapshot_maintenance(stream: DataFrame, sink: str, checkpoint: str,
                               trigger: dict | None = None) -> StreamingQuery:
    """Maintain the day-campaign-category-merchant roll-up incrementally.

    A streaming aggregation keeps the running sum and row count of every group in
    its checkpointed state and, per micro-batch, emits the groups that changed; these
    replace the earlier totals in the sink. Read with :func:`read_snapshot_state`.
    """
    rollup = stream.groupBy(*SNAPSHOT_KEYS).agg(F.sum("conversion_value").cast("decimal(28,2)").alias("total_revenue"),
                                                F.count(F.lit(1)).alias("total_conversions"))
    table = _snapshot_totals(stream.sparkSession, sink)

    def merge(batch: DataFrame, batch_id: int) -> None:
        _keep(table, batch.withColumn(BATCH, F.lit(batch_id).cast("long")), batch_id)

    return _start(rollup, checkpoint, trigger, merge, mode="update")


def read_snapshot_state(spark: SparkSession, sink: str) -> DataFrame:
    return _snapshot_totals(spark, sink).read().drop(BATCH)


# ---------------------------------------------------------- late arrival alerts


def late_arrivals(rows: DataFrame) -> DataFrame:
    """Alert rows for conversions that arrived more than a day after they happened."""
    lag = lag_micros("ingest_ts", "event_ts")
    return rows.where(lag > F.lit(MICROS_PER_DAY)).select(
        "conversion_id", "merchant_id", "event_ts", "ingest_ts",
        F.floor(lag / F.lit(MICROS_PER_HOUR)).cast("long").alias("lag_hours"))


def start_late_arrival_alerts(stream: DataFrame, sink: str, checkpoint: str,
                              trigger: dict | None = None) -> StreamingQuery:
    """Append one alert per late row to ``sink`` exactly once (per-batch partitions)."""
    def emit(batch: DataFrame, batch_id: int) -> None:
        write_batch(late_arrivals(batch), sink, batch_id)

    return _start(stream, checkpoint, trigger, emit)


def read_alerts(spark: SparkSession, sink: str) -> DataFrame:
    return read_batches(spark, sink).drop(BATCH)


# ---------------------------------------------------------------- feed ingest


def start_feed_ingest(line_stream: DataFrame, accepted_sink: str, rejected_sink: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Parse landed conversion files as they appear, quarantining invalid lines.

    ``line_stream`` comes from :func:`starlens.streaming.sources.landed_line_stream`.
    The checkpoint lists the files of each micro-batch, so each file is parsed once,
    even across restarts, and a replayed batch replaces its own output.
    """
    def ingest(batch: DataFrame, batch_id: int) -> None:
        read_order = batch.withColumn("__seq", F.monotonically_increasing_id())
        lines = number_lines(read_order).select(
            F.lit(None).cast("bigint").alias("line_id"), F.lit("conversions").alias("feed"), "file_name",
            "line_no", "line")
        classified = classify_conversion_lines(lines).persist()
        try:
            write_batch(accepted_conversions(classified), accepted_sink, batch_id)
            write_batch(rejected_lines(classified), rejected_sink, batch_id)
        finally:
            classified.unpersist()

    return _start(line_stream, checkpoint, trigger, ingest)


def read_ingested(spark: SparkSession, sink: str) -> DataFrame:
    return read_batches(spark, sink).drop(BATCH)


# ----------------------------------------------------------------- word count


def _word_counts(spark: SparkSession, sink: str) -> LatestTable:
    return LatestTable(spark, sink, "word string, word_count bigint, batch_id bigint", ["word"], BATCH)


def start_word_count(stream: DataFrame, sink: str, checkpoint: str, min_length: int = 5,
                     trigger: dict | None = None) -> StreamingQuery:
    """Running counts of cleaned words of at least ``min_length`` characters.

    The counts live in the streaming aggregation state; each micro-batch emits the
    words whose count changed, which replace their earlier counts in the sink, so
    the sink always holds the complete result. Read with :func:`read_word_counts`.
    """
    words = stream.select(F.explode(clean_words("line")).alias("word")).where(F.length("word") >= min_length)
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))
    table = _word_counts(stream.sparkSession, sink)

    def merge(batch: DataFrame, batch_id: int) -> None:
        _keep(table, batch.withColumn(BATCH, F.lit(batch_id).cast("long")), batch_id)

    return _start(counts, checkpoint, trigger, merge, mode="update")


def read_word_counts(spark: SparkSession, sink: str) -> DataFrame:
    return _word_counts(spark, sink).read().drop(BATCH)


# ------------------------------------------------------- watermarked hourly counts


def start_hourly_counts(stream: DataFrame, sink: str, checkpoint: str, lateness: str = "2 hours",
                        trigger: dict | None = None) -> StreamingQuery:
    """Event counts per campaign and event hour, each hour closed ``lateness`` after the newest event seen.

    Rows whose hour is already closed when they arrive are dropped, so each hour is
    written once, in append mode, to a Parquet sink (exactly once through the sink's
    own log).
    """
    hourly = (stream.withWatermark("event_ts", lateness)
              .groupBy(F.window("event_ts", "1 hour"), "campaign_id")
              .agg(F.count(F.lit(1)).alias("events"))
              .select(F.col("window.start").alias("hour_start"), F.col("window.end").alias("hour_end"),
                      "campaign_id", "events"))
    with state_on_disk(stream.sparkSession):
        return (hourly.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
                .outputMode("append").trigger(**(trigger or DEFAULT_TRIGGER)).start())


def main(argv: list[str] | None = None) -> None:
    """Command line: start one streaming job over a landing folder and wait for it.

    ``python -m starlens.streaming.jobs dedup LANDING SINK CHECKPOINT [--once]``; jobs are
    ``dedup``, ``revenue``, ``snapshot``, ``alerts``, ``words``, ``hourly`` and ``feed``, which puts accepted and rejected
    lines into two folders of its sink. With ``--once`` the
    job processes what has landed and stops; otherwise it checks for new files every
    minute.
    """
    import argparse

    from starlens.session import build_session
    from starlens.streaming import sources

    parser = argparse.ArgumentParser(prog="starlens.streaming.jobs")
    parser.add_argument("job", choices=["dedup", "revenue", "snapshot", "alerts", "words", "hourly", "feed"])
    parser.add_argument("landing")
    parser.add_argument("sink")
    parser.add_argument("checkpoint")
    parser.add_argument("--once", action="store_true")
    parser.add_argument("--max-files", type=int, default=100)
    args = parser.parse_args(argv)
    spark = build_session()
    trigger = {"availableNow": True} if args.once else {"processingTime": "1 minute"}
    if args.job == "words":
        query = start_word_count(sources.text_line_stream(spark, args.landing, args.max_files), args.sink,
                                 args.checkpoint, trigger=trigger)
    elif args.job == "feed":
        query = start_feed_ingest(sources.landed_line_stream(spark, args.landing, args.max_files), f"{args.sink}/accepted",
                                  f"{args.sink}/rejected", args.checkpoint, trigger=trigger)
    else:
        stream = sources.conversion_stream(spark, args.landing, args.max_files)
        start = {"dedup": start_conversion_dedup, "revenue": start_merchant_daily_revenue, "snapshot": start_snapshot_maintenance,
                 "alerts": start_late_arrival_alerts, "hourly": start_hourly_counts}[args.job]
        query = start(stream, args.sink, args.checkpoint, trigger=trigger)
    query.awaitTermination()


if __name__ == "__main__":
    main()
