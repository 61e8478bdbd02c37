"""Stopped and restarted jobs give the uninterrupted result. All rows are made up for the tests."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starlens.operators import keyed_table
from starlens.plans import conversions
from starlens.plans.snapshots import rollup_facts
from starlens.plans.staged import merge_conversion_batches, run_stage, staged_merchant_report
from starlens.schemas import TEXT_LINES
from starlens.streaming import jobs, sources
from tests.test_edge_cases import FACT_DDL, fact


def _facts(spark):
    base = dt.datetime(2025, 12, 1, 10, 0)
    rows = [
        fact(1, 20251201, merchant=1, value="10.00", ingest=base),
        fact(1, 20251201, merchant=1, value="12.50", ingest=base + dt.timedelta(days=3)),   # correction
        fact(2, 20251202, merchant=2, value="5.00", ingest=base + dt.timedelta(hours=1)),
        fact(2, 20251202, merchant=2, value="5.00", ingest=base + dt.timedelta(hours=1)),   # redelivery
        fact(3, 20251203, merchant=1, value=None, ingest=base + dt.timedelta(days=40), event=base),
        fact(4, 20251209, merchant=2, value="7.00", ingest=base + dt.timedelta(days=2)),
    ]
    return spark.createDataFrame(rows, FACT_DDL)


def _merchants(spark):
    return spark.createDataFrame([(1, "Shop, one", "FR"), (2, "Shop\ttwo", "DE")],
                                 "merchant_id bigint, merchant_name string, country string")


def test_a_committed_stage_is_not_run_again(spark, scratch_dir):
    stage = os.path.join(scratch_dir, "stage")
    calls = []

    def build():
        calls.append(1)
        return spark.createDataFrame([(1,)], "x int")

    first = run_stage(spark, stage, build)
    second = run_stage(spark, stage, build)
    assert first == second and len(calls) == 1


def test_staged_report_resumes_after_a_half_written_stage(spark, scratch_dir):
    facts, merchants = _facts(spark), _merchants(spark)
    work = os.path.join(scratch_dir, "work")
    # A stopped run left a half-written attempt of stage one without a commit marker.
    os.makedirs(os.path.join(work, "stage1_join", "attempt-stopped"))
    with open(os.path.join(work, "stage1_join", "attempt-stopped", "part-0.parquet"), "w") as fh:
        fh.write("not parquet")
    got = staged_merchant_report(spark, facts, merchants, work)
    again = staged_merchant_report(spark, facts, merchants, work)
    expected = conversions.merchant_revenue_report(facts, merchants)
    assert sorted(got.collect()) == sorted(expected.collect()) == sorted(again.collect())
    assert ("Shop\ttwo", "DE", Decimal("10.00")) in [tuple(r) for r in got.collect()]


def test_keyed_table_batches_are_idempotent(spark, scratch_dir):
    table = os.path.join(scratch_dir, "keyed")
    rows = spark.createDataFrame([(1, 5), (2, 6)], "k bigint, v bigint")
    keyed_table.write_batch(rows, table, 0)
    keyed_table.write_batch(rows.withColumn("v", F.col("v") + 1), table, 1)
    keyed_table.write_batch(rows.withColumn("v", F.col("v") + 1), table, 1)
    latest = keyed_table.read_latest(spark, table, "k", "v")
    assert sorted(latest.collect()) == [(1, 6), (2, 7)]


def test_merging_batches_twice_changes_nothing(spark, scratch_dir):
    facts = _facts(spark)
    arrivals = facts.withColumn("batch", F.date_format("ingest_ts", "yyyyMMdd").cast("int"))
    target = os.path.join(scratch_dir, "target")
    first = sorted(merge_conversion_batches(spark, arrivals, target).collect())
    again = sorted(merge_conversion_batches(spark, arrivals, target).collect())
    expected = sorted(conversions.dedupe_conversion_facts(facts).collect())
    assert first == again == expected


@pytest.mark.parametrize("whole_day", [True, False])
def test_rows_that_arrive_later_on_the_last_merged_day_are_merged(spark, scratch_dir, whole_day):
    facts = _facts(spark)
    arrivals = facts.withColumn("batch", F.date_format("ingest_ts", "yyyyMMdd").cast("int")).cache()
    last = arrivals.agg(F.max("batch")).first()[0]
    late = (F.col("batch") == last) & (F.col("conversion_id") % 2 == 0)
    target = os.path.join(scratch_dir, "target")
    merge_conversion_batches(spark, arrivals.where(~late), target)
    merged = merge_conversion_batches(spark, arrivals if whole_day else arrivals.where(late), target)
    assert sorted(merged.collect()) == sorted(conversions.dedupe_conversion_facts(facts).collect())


def _land(spark, facts, folder, parts):
    ordered = facts.orderBy("ingest_ts").collect()
    size = -(-len(ordered) // parts)
    for i in range(parts):
        chunk = ordered[i * size:(i + 1) * size]
        if chunk:
            spark.createDataFrame(chunk, FACT_DDL).coalesce(1).write.parquet(os.path.join(folder, f"chunk={i}"))


def _forget_last_commit(checkpoint):
    """As if the job had stopped after writing its last batch: the batch is replayed."""
    commits = os.path.join(checkpoint, "commits")
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def _run_twice_with_a_replay(start, land_more, checkpoint):
    """Run a job, replay its last batch, then let it go on with rows that landed later."""
    for again in (lambda: None, lambda: _forget_last_commit(checkpoint), land_more):
        again()
        query = start()
        query.awaitTermination()
        query.stop()


def _daily(facts):
    return facts.sparkSession.createDataFrame(
        [(r.merchant_id, r.date_id, r.revenue, r.conversions) for r in conversions.daily_merchant_revenue(facts).collect()],
        "merchant_id long, date_id int, revenue decimal(28,2), conversions long")


@pytest.mark.parametrize("start, read, expected", [
    (jobs.start_conversion_dedup, jobs.read_deduplicated, conversions.dedupe_conversion_facts),
    (jobs.start_merchant_daily_revenue, jobs.read_merchant_daily_revenue, _daily),
    (jobs.start_snapshot_maintenance, jobs.read_snapshot_state, rollup_facts),
    (jobs.start_late_arrival_alerts, jobs.read_alerts, jobs.late_arrivals),
], ids=["dedup", "merchant_daily", "snapshot", "alerts"])
def test_conversion_streams_survive_restarts_and_replayed_batches(spark, scratch_dir, monkeypatch, start, read, expected):
    monkeypatch.setattr(jobs, "FAN", 2)
    facts = _facts(spark)
    landing, sink, ckpt = (os.path.join(scratch_dir, n) for n in ("landing", "sink", "ckpt"))
    _land(spark, facts, landing, 3)
    # Made-up corrections: one moves a conversion to another merchant and day, the other comes after a newer version.
    late = spark.createDataFrame([fact(2, 20251205, merchant=1, value="6.00", ingest=dt.datetime(2026, 2, 1)),
                                  fact(1, 20251201, merchant=1, value="11.00", ingest=dt.datetime(2025, 12, 2))], FACT_DDL)
    _run_twice_with_a_replay(lambda: start(sources.conversion_stream(spark, landing), sink, ckpt),
                             lambda: _land(spark, late, landing + "/later", 1), ckpt)
    want = {tuple(r) for r in expected(facts.union(late)).collect()}
    got = [tuple(r) for r in read(spark, sink).collect()]
    assert want and set(got) == want
    assert len(got) == expected(facts.union(late)).count()


def test_word_counts_survive_restarts_and_replayed_batches(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(jobs, "FAN", 2)
    landing, sink, ckpt = (os.path.join(scratch_dir, n) for n in ("landing", "sink", "ckpt"))

    def land(name, line):
        spark.createDataFrame([(1, "f", 1, line)], TEXT_LINES).coalesce(1).write.parquet(os.path.join(landing, name))

    land("a", "Winter winter sale")
    land("b", "summer, winter")
    _run_twice_with_a_replay(lambda: jobs.start_word_count(sources.text_line_stream(spark, landing), sink, ckpt),
                             lambda: land("c", "summer autumn"), ckpt)
    assert {tuple(r) for r in jobs.read_word_counts(spark, sink).collect()} == {("winter", 3), ("summer", 2), ("autumn", 1)}


def test_feed_ingest_survives_restarts_and_replayed_batches(spark, scratch_dir):
    landing, accepted, rejected, ckpt = (os.path.join(scratch_dir, n) for n in ("landing", "accepted", "rejected", "ckpt"))

    def land(name, line):
        spark.createDataFrame([(line,)], "value string").coalesce(1).write.text(os.path.join(landing, name))

    land("a", "105000000001,12,20251115,10000000059,177189,3010,2002,1,PURCHASE,12,66,1")
    land("a2", "not a conversion")
    land("b", "nor this")
    _run_twice_with_a_replay(lambda: jobs.start_feed_ingest(sources.landed_line_stream(spark, landing), accepted, rejected, ckpt),
                             lambda: land("c", "or this"), ckpt)
    assert sorted(r.line for r in jobs.read_ingested(spark, rejected).collect()) == ["nor this", "not a conversion", "or this"]
    assert [r.conversion_value for r in jobs.read_ingested(spark, accepted).collect()] == [Decimal("12.66")]


def test_streaming_snapshot_and_alerts_match_the_batch_results(spark, scratch_dir):
    facts = _facts(spark)
    landing = os.path.join(scratch_dir, "landing")
    _land(spark, facts, landing, 3)
    sink = os.path.join(scratch_dir, "snap")
    query = jobs.start_snapshot_maintenance(sources.conversion_stream(spark, landing), sink,
                                            os.path.join(scratch_dir, "ck1"))
    query.awaitTermination()
    query.stop()
    assert sorted(jobs.read_snapshot_state(spark, sink).collect()) == sorted(rollup_facts(facts).collect())

    alerts = os.path.join(scratch_dir, "alerts")
    query = jobs.start_late_arrival_alerts(sources.conversion_stream(spark, landing), alerts,
                                           os.path.join(scratch_dir, "ck2"))
    query.awaitTermination()
    query.stop()
    expected = sorted(tuple(r) for r in jobs.late_arrivals(facts).collect())
    assert expected and sorted(tuple(r) for r in jobs.read_alerts(spark, alerts).collect()) == expected


def test_hourly_counts_close_hours_and_drop_rows_behind_the_watermark(spark, scratch_dir):
    base = dt.datetime(2025, 6, 1, 0, 0)
    rows = []
    for i in range(12):                       # made-up events, one every 30 minutes, arriving on time
        t = base + dt.timedelta(minutes=30 * i)
        rows.append(fact(i + 1, campaign=1, event=t, ingest=t))
    late_t = base + dt.timedelta(minutes=10)  # an event for the first hour arriving after it closed
    rows.append(fact(99, campaign=1, event=late_t, ingest=base + dt.timedelta(hours=6)))
    facts = spark.createDataFrame(rows, FACT_DDL)
    landing = os.path.join(scratch_dir, "landing")
    _land(spark, facts, landing, 13)
    sink = os.path.join(scratch_dir, "hourly")
    query = jobs.start_hourly_counts(sources.conversion_stream(spark, landing), sink, os.path.join(scratch_dir, "ck"),
                                     lateness="1 hour")
    query.awaitTermination()
    query.stop()
    got = {r.hour_start: r.events for r in spark.read.parquet(sink).collect()}
    # Hours 00..03 are closed by the watermark (latest event 05:30 minus one hour); the late row is dropped.
    assert got == {base + dt.timedelta(hours=h): 2 for h in range(4)}


def test_exported_category_campaign_lines_read_back_to_the_report(spark, sf001):
    from starlens.plans import staged

    lines = staged.run_export_category_campaign_lines(spark, sf001).collect()
    back = set()
    for row in lines:
        key, measures = row.line.split("\t", 1)
        category, campaign = key.split("|", 1)
        revenue, count = [m.split("=", 1)[1] for m in measures.split("\t")]
        back.add((category, campaign, None if revenue == "null" else Decimal(revenue), int(count)))
    assert back == {tuple(r) for r in conversions.run_category_campaign_report(spark, sf001).collect()}


def test_compaction_keeps_the_latest_view(spark, scratch_dir):
    table, compacted = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "c")
    for batch in range(4):
        rows = spark.createDataFrame([(k, batch * 10 + k) for k in range(5)], "k bigint, v bigint")
        keyed_table.write_batch(rows.where(F.col("k") % (batch + 1) == 0), table, batch)
    before = sorted(keyed_table.read_latest(spark, table, "k", "v").collect())
    keyed_table.compact(spark, table, compacted, "k", "v", batch_id=4)
    after = sorted(keyed_table.read_latest(spark, compacted, "k", "v").collect())
    assert before == after
    assert keyed_table.read_batches(spark, compacted).select("batch_id").distinct().count() == 1
