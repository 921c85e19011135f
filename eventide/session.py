"""Session settings and the shared work folder.

Event times are UTC; AQE re-plans joins and coalesces partitions at run time;
skewed sort-merge joins are split by AQE.  The shared folder for checkpoints,
stream state and written tables comes from ``spark.checkpoint.dir`` (the
cluster names it); nothing here falls back to a machine-local folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "eventide",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the engine's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the operators rely on to a session."""
    for key, value in DEFAULT_CONF.items():
        if key.startswith("spark.sql.streaming.stateStore"):
            continue
        spark.conf.set(key, value)
    return spark


def keep_state_in_rocksdb(spark: SparkSession) -> None:
    """Streams started from now on keep their state on disk.  A micro-batch adds
    its changes to the checkpoint, not a new copy of the state's files."""
    for key, value in DEFAULT_CONF.items():
        if key.startswith("spark.sql.streaming.stateStore"):
            spark.conf.set(key, value)


@contextmanager
def small_state(spark: SparkSession, provider: str = "HDFSBackedStateStoreProvider") -> Iterator[None]:
    """For streams started inside whose state is small, such as a few open windows.

    Every micro-batch writes files for each partition of the state, so there is
    one partition for each core and not one for each shuffle partition.
    """
    parts = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    settings = {"spark.sql.shuffle.partitions": str(parts),
                "spark.sql.streaming.stateStore.providerClass": f"org.apache.spark.sql.execution.streaming.state.{provider}"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and staged tables."""
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder (HDFS, S3, ...) "
            "for checkpoints and staged tables")
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def write_once(df: DataFrame, path: str) -> DataFrameWriter:
    """A writer of ``df`` to ``path`` that does nothing once an earlier write there
    finished (a failed one leaves its folder without rows).  A finished write
    leaves its mark even where the cluster's own settings have it off."""
    spark = df.sparkSession
    target = spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    done = target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)
    return (df.write.mode("ignore" if done else "append")
              .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"))
