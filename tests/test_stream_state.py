"""Where streams keep their state, and how they list their files. All rows are made up for the tests."""

import json
import os

from starlens.session import LISTING_CONF, STATE_CONF, few_listing_tasks
from starlens.streaming import jobs, sources
from tests.test_edge_cases import FACT_DDL, fact


def test_state_is_on_disk_in_any_session(spark, scratch_dir):
    landing, sink, ckpt = (os.path.join(scratch_dir, n) for n in ("landing", "sink", "ckpt"))
    spark.createDataFrame([fact(1, 20251201, merchant=1, value="10.00")], FACT_DDL).write.parquet(landing)
    plain = spark.newSession()
    for key in STATE_CONF:
        plain.conf.unset(key)
    jobs.start_snapshot_maintenance(sources.conversion_stream(plain, landing), sink, ckpt).awaitTermination()
    with open(f"{ckpt}/offsets/0") as log:
        settings = json.loads(log.read().splitlines()[1])["conf"]
    assert settings["spark.sql.streaming.stateStore.providerClass"].endswith("RocksDBStateStoreProvider")
    assert all(plain.conf.get(key, None) is None for key in STATE_CONF)


def test_many_landed_folders_are_listed_in_few_tasks(spark, scratch_dir):
    landing, accepted, rejected, ckpt = (os.path.join(scratch_dir, n) for n in ("landing", "accepted", "rejected", "ckpt"))
    for i in range(80):
        os.makedirs(f"{landing}/file={i}")
        with open(f"{landing}/file={i}/part-0.txt", "w") as out:
            out.write("not a conversion\n")
    plain = spark.newSession()
    for key in LISTING_CONF:
        plain.conf.unset(key)
    with few_listing_tasks(plain):
        query = jobs.start_feed_ingest(sources.landed_line_stream(plain, landing, max_files=80), accepted, rejected, ckpt)
        query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
    assert 0 < max(stage.numTasks for stage in stages if stage) <= 32
    assert spark.read.parquet(rejected).count() == 80
    assert all(plain.conf.get(key, None) is None for key in LISTING_CONF)
