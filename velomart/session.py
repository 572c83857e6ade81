"""Session settings and the shared storage folder the jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the warehouse relies on.

    All source times are UTC wall-clock text; parsing and formatting them in
    UTC keeps keys and date keys independent of where the job runs.  Adaptive
    execution re-plans joins from runtime sizes and splits skewed partitions.
    Stored tables hold many hexadecimal keys, which Zstandard makes half as
    long and the default codec leaves as they are.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.parquet.compression.codec", "zstd")
    return spark


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shared_root(spark: SparkSession) -> str:
    """Folder shared by the whole cluster, taken from ``spark.checkpoint.dir``.

    Every table the jobs persist and every streaming checkpoint lives under it,
    so a lost executor never takes state with it.  Only a local-mode session
    without the setting gets a private temporary folder (as in tests); on a
    cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by the cluster"
            )
        app = spark.sparkContext.applicationId
        root = _LOCAL_FALLBACK.get(app)
        if root is None:
            root = tempfile.mkdtemp(prefix="velomart-")
            _LOCAL_FALLBACK[app] = root
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the shared root for one run."""
    return f"{shared_root(spark)}/{purpose}/run-{uuid.uuid4().hex[:12]}"
