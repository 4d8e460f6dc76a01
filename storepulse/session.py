"""Session settings and the shared scratch folder.

Jobs that must cut lineage or keep streaming state write under the folder the
cluster names in ``spark.checkpoint.dir``. That folder has to be shared by all
executors (HDFS, S3, a mounted volume). Only a local-mode session, as used in
tests and on a laptop, may fall back to a fresh local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings that suit these workloads at any scale: adaptive execution
# coalesces the many small shuffle partitions of a one-day query, splits the
# skewed partitions of hot devices and buyers, and turns a join into a
# broadcast only after measuring the small side at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Target shuffle partition size; start high (spark.sql.shuffle.partitions
    # of about total shuffle bytes / 256 MB) and let adaptive execution merge.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "storepulse", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the recommended settings.

    ``master`` is left unset on a cluster, where the launcher provides it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint dir). In local
    mode, where no shared storage exists, an unset folder is replaced by a new
    temporary one; on a cluster an unset folder is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    # The setting itself is fixed at start-up; the context's folder is not.
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="storepulse-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder path under the checkpoint root for one run of one job.

    Spark's writers create it on first use.
    """
    return f"{checkpoint_root(spark)}/storepulse/{name}-{uuid.uuid4().hex[:12]}"
