"""Session settings the jobs are written for, and the shared scratch folder."""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: ANSI SQL (errors instead of silent wrap-around),
# adaptive execution (coalesces small shuffles, splits skewed partitions,
# turns joins into broadcasts when a side proves small at run time), and a
# RocksDB state store so streaming state (one entry per transaction version)
# lives off the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
}


MIB = 1024 * 1024

# Bounds for the sizing rule below: scan splits between 16 and 256 MiB of
# Parquet, and shuffle partitions of about 128 MiB.
MIN_SCAN_SPLIT = 16 * MIB
MAX_SCAN_SPLIT = 256 * MIB
SHUFFLE_PARTITION_BYTES = 128 * MIB


def partition_sizing(input_bytes: int, task_slots: int, shuffled_fraction: float = 1.0) -> dict[str, str]:
    """Partition settings for a job reading about ``input_bytes`` of Parquet on ``task_slots`` cores.

    - Scan splits (``spark.sql.files.maxPartitionBytes``) are as large as
      256 MiB, but small enough that the scan runs in at least two waves, so
      the slots stay busy and a lost executor re-runs small pieces.
    - ``spark.sql.shuffle.partitions`` is the count adaptive execution starts
      from: one partition per 128 MiB of shuffled data (``shuffled_fraction``
      of the input; row-level jobs such as version resolution shuffle about
      their projected input, the band reports almost nothing), never fewer
      than two per slot. Adaptive execution then merges
      partitions up to the advisory size and splits skewed ones.
    - Merging follows the advisory size rather than maximum parallelism.

    Streaming state is split by the shuffle-partition count in force when a
    stream first starts; size it for the state the stream will hold.
    """
    if input_bytes < 0 or task_slots < 1 or shuffled_fraction < 0:
        raise ValueError("input_bytes and shuffled_fraction must be >= 0 and task_slots >= 1")
    split = min(MAX_SCAN_SPLIT, max(MIN_SCAN_SPLIT, input_bytes // (2 * task_slots)))
    wanted = math.ceil(input_bytes * shuffled_fraction / SHUFFLE_PARTITION_BYTES)
    partitions = max(2 * task_slots, wanted)
    return {
        "spark.sql.files.maxPartitionBytes": str(split),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(SHUFFLE_PARTITION_BYTES),
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * SHUFFLE_PARTITION_BYTES),
    }


def apply_partition_sizing(
    spark: SparkSession, input_bytes: int, task_slots: int | None = None, shuffled_fraction: float = 1.0
) -> dict[str, str]:
    """Set :func:`partition_sizing` on a running session (slots default to its parallelism); returns the settings."""
    slots = task_slots or spark.sparkContext.defaultParallelism
    settings = partition_sizing(input_bytes, slots, shuffled_fraction)
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "idlefunds") -> SparkSession:
    """A session with the recommended settings (for local runs and tests)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-written tables.

    Taken from the context's checkpoint folder or ``spark.checkpoint.dir``.
    When neither is set, a session on one machine gets a fresh local folder;
    on a cluster, where executors could not see it, that is an error.
    """
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        conf_dir = tempfile.mkdtemp(prefix="idlefunds-ckpt-")
    spark.sparkContext.setCheckpointDir(conf_dir)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a folder to write to (see :func:`checkpoint_root`)."""
    checkpoint_root(spark)


def work_folder(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """A folder under the checkpoint root for table ``name`` (a new unique one if ``fresh``)."""
    suffix = f"{name}-{uuid.uuid4().hex[:12]}" if fresh else name
    return f"{checkpoint_root(spark)}/idlefunds/{suffix}"
