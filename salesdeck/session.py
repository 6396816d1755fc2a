"""Spark session settings and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the library relies on. Adaptive execution re-plans joins from
# measured shuffle sizes (broadcasting a side only once it is known to be
# small) and splits skewed join partitions; dates are computed without a
# session time zone because all source times are zone-less.
# Partition sizes target a few hundred MB per task, which keeps shuffle
# blocks large on a big cluster and lets adaptive execution coalesce the
# small reports; streaming state goes to RocksDB, off the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "salesdeck", conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Staged snapshots, published tables of the scheduled jobs and streaming
    checkpoints live below it, so they survive the loss of any executor. The
    setting belongs to the cluster; the library never invents one.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return value.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder below the checkpoint folder for one run of ``job``."""
    return f"{checkpoint_dir(spark)}/salesdeck/{job}/{uuid.uuid4().hex}"


def job_folder(spark: SparkSession, job: str) -> str:
    """The stable folder of ``job`` below the checkpoint folder, kept across runs."""
    return f"{checkpoint_dir(spark)}/salesdeck/{job}"


def remove_run_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that ``run_folder`` made in this run, once nothing reads it any more."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
