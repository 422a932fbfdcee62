"""Spark session settings and the shared work area for tables the jobs write.

Jobs that persist something (raw tables, quarantines, logs, merge snapshots,
stream checkpoints) write under the folder the cluster names in
``spark.checkpoint.dir``. That folder must be shared storage (HDFS, S3, ...)
on a real cluster, because executors write into it and a lost executor's
work is redone by another. Only a local-mode session without the setting
gets a private scratch folder, which is what tests use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution (partition
# coalescing and skew-join splitting), and no UI server.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Let Spark remove checkpoint files once nothing references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", app_name: str = "tidemark",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Taken from ``spark.checkpoint.dir`` (or a directory already set on the
    SparkContext). A local-mode session without one gets a fresh scratch
    folder; any other master must name one, since executors on other hosts
    cannot see a local folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs "
                           "that write tables or checkpoints")
    scratch = tempfile.mkdtemp(prefix="tidemark-")
    sc.setCheckpointDir(scratch)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"



def cluster_settings(total_cores: int, shuffle_bytes_per_task: str = "256m") -> dict[str, str]:
    """Settings for a large cluster, sized from its total executor cores.

    Shuffles start at three partitions per core and adaptive execution
    coalesces them toward ``shuffle_bytes_per_task`` and splits skewed
    partitions (a hot key's share is cut into tasks of about that size), so a
    partition fits executor memory whatever the data volume. Scans keep
    Spark's 128 MB splits.
    """
    return {
        "spark.sql.shuffle.partitions": str(3 * total_cores),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": shuffle_bytes_per_task,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": shuffle_bytes_per_task,
        "spark.sql.files.maxPartitionBytes": "128m",
    }
