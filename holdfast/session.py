"""Session settings and the shared storage folder.

Stored tables (clean tables, the panel, the action log, reports) go below
one shared folder that every executor can reach. The folder is the one the
cluster names in ``spark.checkpoint.dir``; jobs read it from the session and,
on a cluster, never fall back to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on. Times are stored as UTC instants and all day
# boundaries are computed in UTC, whatever the session zone; AQE re-plans
# joins and coalesces shuffle partitions at run time and splits skewed join
# partitions. Streaming state lies on disk, since it may grow with the result.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "holdfast", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present: stored tables must live where
    every executor and a restarted job can find them. A local session
    (``local[...]`` master) that names none gets a fresh folder of its own,
    set as the session's checkpoint folder, so single-machine runs work.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for stored tables")
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        value = tempfile.mkdtemp(prefix="holdfast-")
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def store_dir(spark: SparkSession, data_dir: str) -> str:
    """Folder of the stored tables derived from the raw tables in ``data_dir``.

    Each input folder gets its own store, so outputs built from different
    inputs never mix. A path with a scheme is taken as it stands, so it leads
    to the same store from any working folder.
    """
    path = data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)
    tag = hashlib.md5(path.encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/holdfast-store/{tag}"
