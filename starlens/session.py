"""Session settings and shared working folders.

The defaults favour large inputs: adaptive execution re-plans joins and coalesces
shuffle partitions at run time, skewed join partitions are split, and timestamps
are read in UTC.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# State of streams beyond an executor's memory: kept in RocksDB, whose own memory is bounded.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# However many folders a stream's files lie in, Spark lists them in this many tasks, not in one for each.
LISTING_CONF = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "32"}

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    **STATE_CONF,
    **LISTING_CONF,
}


def build_session(master: str | None = None, app_name: str = "starlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings.

    ``conf`` entries override the defaults. On a cluster leave ``master`` unset and
    set ``spark.checkpoint.dir`` to a shared folder.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def _defaults(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """``conf`` holds inside, but for what the session sets itself."""
    added = [key for key in conf if spark.conf.get(key, None) is None]
    for key in added:
        spark.conf.set(key, conf[key])
    try:
        yield
    finally:
        for key in added:
            spark.conf.unset(key)


def state_on_disk(spark: SparkSession) -> AbstractContextManager[None]:
    """Streams started inside keep their state as ``STATE_CONF`` says, unless the session has settings of its own."""
    return _defaults(spark, STATE_CONF)


def few_listing_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """Streams that are defined and run to their end inside list their files as ``LISTING_CONF`` says.

    A session of :func:`build_session` needs no such block, and a setting that the session has itself counts first.
    """
    return _defaults(spark, LISTING_CONF)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` when the session names one. Only a local session
    without that setting gets a fresh temporary folder, which is then registered
    as its checkpoint folder; a cluster session without it is an error, because a
    machine-local folder is not visible to every executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="starlens-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's file system so any scheme works."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file (overwriting), through Hadoop's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Text of a marker file, or None when it does not exist."""
    if not path_exists(spark, path):
        return None
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def rename_path(spark: SparkSession, src: str, dst: str) -> bool:
    """Atomically rename a folder (a single metadata operation on HDFS-like stores)."""
    jvm = spark.sparkContext._jvm
    src_path = jvm.org.apache.hadoop.fs.Path(src)
    fs = src_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    dst_path = jvm.org.apache.hadoop.fs.Path(dst)
    parent = dst_path.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(src_path, dst_path))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what a folder holds; none if it isn't there."""
    if not path_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [entry.getPath().getName() for entry in fs.listStatus(hpath)]


def set_changed(spark: SparkSession, path: str, seconds: float) -> None:
    """Set a file's time of change, in seconds since 1970."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).setTimes(hpath, int(seconds * 1000), -1)


def delete_path(spark: SparkSession, path: str) -> None:
    """Remove a file or folder; callers pass only what they wrote themselves in the same run."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


__all__ = [
    "RECOMMENDED_CONF", "STATE_CONF", "LISTING_CONF", "build_session", "state_on_disk", "few_listing_tasks", "checkpoint_root", "work_folder", "path_exists", "write_marker",
    "read_marker", "rename_path", "list_names", "set_changed", "delete_path",
]
