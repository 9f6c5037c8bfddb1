"""Session construction and scratch locations.

Jobs that cut lineage or stage intermediate tables write them under the
folder named by ``spark.checkpoint.dir``, which on a cluster must be shared
storage.  A local session without that setting gets a fresh temporary folder,
so tests can run anywhere.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Stream state in RocksDB: kept on local disk rather than the JVM heap and checkpointed
# as change logs, since de-duplication and window state grow with the stream.  All state
# of one executor shares 500 MB of memory.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the rows of the state would take one more lookup for each write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "500",
}

# Settings every sluice job relies on: UTC session time, adaptive execution
# (runtime partition coalescing and skew-join splitting), and stream state on disk.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    **DISK_STATE,
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "sluice", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with the sluice defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Uses ``spark.checkpoint.dir`` (or a folder already set on the context).
    Only a local-mode session may fall back to a new temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for cluster runs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sluice-checkpoint-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the checkpoint folder for one run's files."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply runtime settings while the block runs, then put back what was there."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def tidy_phases(spark: SparkSession):
    """For jobs that run in phases, each ending in a checkpoint or a written table:
    remove a phase's shuffle files once it has ended, so that disks hold one phase at a time."""
    return session_settings(spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"})


def disk_state(spark: SparkSession):
    """For streams whose state grows with their input: one that starts within the block keeps its state on disk.

    What the session itself says about stream state holds, and a restarted stream goes on with the kind that its checkpoint has.
    """
    return session_settings(spark, {key: value for key, value in DISK_STATE.items() if spark.conf.get(key, None) is None})


def text_batches(spark: SparkSession):
    """For jobs that hand whole texts to Python: 1,000 rows at a time.

    Spark's default of 10,000 is meant for short rows; as texts they take much memory on both sides.
    """
    return session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"})
