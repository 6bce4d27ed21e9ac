"""Session helpers: where jobs keep the tables they write, and a local session for tests.

Jobs that store something (a baseline table, the day-partitioned visit store,
counter batches, stream checkpoints) write below one shared folder. On a
cluster that folder must be visible to every executor, so it is taken from the
session setting ``spark.checkpoint.dir``. Only a local session without that
setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a new folder and the setting is
    filled in, so later calls agree. A cluster session without it is an error,
    because a machine-local folder would not be visible to other executors.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder shared by all executors before running jobs that write"
        )
    root = tempfile.mkdtemp(prefix="filingpulse-")
    spark.conf.set(CHECKPOINT_DIR_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared root for one run of one job."""
    return f"{shared_root(spark)}/filingpulse/{name}-{uuid.uuid4().hex[:12]}"


def local_session(
    cores: int = 8, shuffle_partitions: int = 8, app: str = "filingpulse", extra: dict[str, str] | None = None
) -> SparkSession:
    """A local session with the settings the jobs are written for.

    UTC session time, adaptive execution with skew handling, the RocksDB
    state store for streams (state kept off the JVM heap), and no web UI.
    ``extra`` adds or overrides settings.
    """
    builder = SparkSession.builder
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return (
        builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
        .getOrCreate()
    )
