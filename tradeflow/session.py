"""Session settings and the shared work folder used by jobs that write."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# All times in the feed and the warehouse are UTC.
UTC = "UTC"


def build_session(app_name: str = "tradeflow", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session configured for the trade jobs.

    Adaptive execution is on so Spark can coalesce small shuffles, split skewed
    join partitions and switch joins to broadcast when a side turns out small.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": UTC,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; calendar dates are UTC dates."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system the cluster names; it is
    read from the session. Only a local session with no setting gets a fresh
    folder of its own.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    active = sc.getCheckpointDir()
    if configured and not active:
        sc.setCheckpointDir(configured)
    root = configured or active
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="tradeflow-")
        sc.setCheckpointDir(root)
        return root
    raise ValueError("spark.checkpoint.dir is not set; jobs that write need a shared folder")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint root for one job run."""
    return os.path.join(checkpoint_root(spark), "tradeflow", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Used where a job reads the same intermediate result in several branches:
    it is computed once, and a lost executor re-reads files instead of
    re-running the lineage back to the raw feed.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
