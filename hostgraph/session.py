"""Session settings the jobs are tuned for."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins and splits
# skewed partitions from runtime sizes, and all wall-clock rendering is UTC.
# Scan splits and post-shuffle partitions are sized in bytes, so the number of
# tasks follows the data volume instead of a fixed partition count.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.optimizer.dynamicPartitionPruning.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None,
    app_name: str = "hostgraph",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, or ``None`` if unset."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def reuse_once_computed(df):
    """Materialize ``df`` with a reliable checkpoint when the session has a
    checkpoint folder, so a costly input read several times is computed once;
    otherwise return it unchanged (it is then recomputed per use)."""
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df


def scratch_folder(spark: SparkSession) -> str:
    """The shared folder for intermediate results: the one that the cluster names in
    ``spark.checkpoint.dir``.  Only where a session has none, as on a single
    machine, a temporary one is set."""
    if not checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hostgraph-checkpoint-"))
    return checkpoint_dir(spark)


def run_folder(spark: SparkSession, label: str, root: str | None = None) -> str:
    """A new folder for what one run writes, below ``root`` or else the shared scratch folder."""
    return f"{(root or scratch_folder(spark)).rstrip('/')}/{label}-{uuid.uuid4()}"


def written_once(df: DataFrame) -> DataFrame:
    """``df`` computed now and written to the shared folder, so that later reads
    neither repeat the work nor depend on one executor's disk."""
    scratch_folder(df.sparkSession)
    return df.checkpoint(eager=True)
