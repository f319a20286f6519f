"""Session settings and shared locations.

Jobs never hard-code paths. Outputs go under ``civic_metrics.output.dir`` when it is set, else
under the session's warehouse directory (shared storage on a cluster). Lineage cuts use the
checkpoint directory the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "civic_metrics.output.dir"

# Settings the jobs are designed for: adaptive execution re-plans joins from runtime sizes,
# coalesces small shuffle partitions and splits skewed join partitions (one case can hold a large
# share of all events).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # Streaming state (seen event ids, per-case hearing state) lives in RocksDB on local disk
    # rather than on the executor heap, so it can grow with the history.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


# Target sizes for one task's input split and one shuffle partition after adaptive coalescing.
SPLIT_BYTES = 256 * 1024 * 1024
SHUFFLE_PARTITION_BYTES = 256 * 1024 * 1024
MAX_SHUFFLE_PARTITIONS = 100_000


def scale_conf(input_bytes: int, shuffle_ratio: float = 0.5) -> dict[str, str]:
    """Partition settings for an input of ``input_bytes`` (compressed Parquet).

    The initial shuffle partition count is sized so each partition holds about
    ``SHUFFLE_PARTITION_BYTES`` of the expected shuffle volume (``shuffle_ratio`` of the input),
    capped at ``MAX_SHUFFLE_PARTITIONS``; adaptive execution then coalesces small partitions and
    splits skewed ones at five times the median. Scan splits stay at ``SPLIT_BYTES``.
    """
    shuffle_bytes = max(1, int(input_bytes * shuffle_ratio))
    partitions = min(MAX_SHUFFLE_PARTITIONS, max(200, -(-shuffle_bytes // SHUFFLE_PARTITION_BYTES)))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(SHUFFLE_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * SHUFFLE_PARTITION_BYTES),
        "spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES),
    }


def build_session(app_name: str = "civic_metrics", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings (and any overrides)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def output_root(spark: SparkSession) -> str:
    """Root folder for written tables and exports."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    return posixpath.join(output_root(spark), *parts)


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder, set from ``spark.checkpoint.dir`` when not yet active.

    When the cluster names no checkpoint folder, a folder under the output root (shared storage)
    is used, never a machine-local temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None)
    target = configured or output_path(spark, "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()
