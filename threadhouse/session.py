"""Session settings and the shared storage locations jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Optional setting naming the folder that holds saved warehouse tables.
WAREHOUSE_CONF = "threadhouse.warehouse.dir"

# Settings the jobs are designed for on a large cluster. Adaptive execution
# coalesces small shuffle partitions, splits skewed join partitions (a hot
# community, author or post) and turns joins into broadcasts only after
# measuring the smaller side. Scans are split into large Parquet chunks;
# streaming state (every group is kept: no watermark) lives in RocksDB.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "512m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_cluster_settings(spark: SparkSession) -> None:
    """Set each of ``CLUSTER_SETTINGS`` the application did not set itself.

    Values given through spark-submit, spark-defaults or the session builder
    are kept; all of these are runtime SQL settings.
    """
    explicit = spark.sparkContext.getConf()
    for key, value in CLUSTER_SETTINGS.items():
        if not explicit.contains(key):
            spark.conf.set(key, value)


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone: every time in the archives is UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    With the setting unset, the folder that the application registered with
    ``setCheckpointDir`` counts. Where there is none, a local master (tests,
    laptops) gets a fresh temporary folder; on a cluster that is an error,
    since the folder must be on shared storage.
    """
    root = _conf(spark, "spark.checkpoint.dir") or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = _conf(spark, "spark.master") or ""
    if not master.startswith("local"):
        raise ValueError(
            "spark.checkpoint.dir must name a shared folder (for example on HDFS or an object store)"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="threadhouse-"))
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a folder, and return it."""
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def warehouse_root(spark: SparkSession) -> str:
    """Folder for saved tables: the warehouse setting, else under the shared root."""
    return (_conf(spark, WAREHOUSE_CONF) or f"{shared_root(spark)}/threadhouse-warehouse").rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the warehouse root for one job run."""
    return f"{warehouse_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
