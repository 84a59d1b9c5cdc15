"""Session settings and shared working folders.

Jobs that write intermediate or round-trip output put it under the cluster's
shared checkpoint folder (``spark.checkpoint.dir``), never under a
machine-local temporary folder, so that a lost executor or a restarted driver
still finds it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter at scale. AQE re-plans joins from runtime sizes,
# coalesces small shuffle partitions and splits skewed join partitions, so a
# hot key (one nationality, one league-wide file) does not land in one task.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Running counts keep their totals on local disk, not in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Delete a job's checkpoint files once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def conf_for_input(input_bytes: int, partition_bytes: int = 256 * 1024 * 1024) -> dict:
    """Scan and shuffle sizes for an input of ``input_bytes``.

    Scan tasks read ``partition_bytes`` each. The first shuffle starts with
    one partition per ``partition_bytes`` of input, and AQE coalesces what the partial aggregates shrink,
    so a partition never has to hold more than executor memory allows.
    """
    partitions = max(1, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
    }


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "tally", extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for.

    On a cluster leave ``master`` unset and pass ``extra=conf_for_input(n)``
    for an input of ``n`` bytes; AQE coalesces whatever turns out smaller.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SCALE_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master.startswith("local") and not master.startswith("local-cluster")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only when unset.

    The folder named by ``spark.checkpoint.dir`` is used as is. When nothing is
    configured, a local session gets a fresh folder of its own; a cluster
    session must name a shared folder, so it fails instead of guessing.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder that every "
                "executor and the driver can reach")
        configured = tempfile.mkdtemp(prefix="tally-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/tally-work/{label}-{uuid.uuid4().hex}"


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a tables folder."""
    return os.path.join(tables_dir, f"{name}.parquet")
