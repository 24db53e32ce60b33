"""Session settings the library relies on, and where it keeps its working files."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
LISTING_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
#: Enough to keep hundreds of cores busy; Spark's default is 10,000.
LISTING_TASKS = 256


def use_utc(spark: SparkSession) -> None:
    """All clocks are UTC instants; day and hour buckets follow the session zone."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def limit_listing_tasks(spark: SparkSession) -> None:
    """Let a task look up many files of a micro-batch, as starting one takes longer than looking up a file."""
    if int(spark.conf.get(LISTING_CONF)) > LISTING_TASKS:
        spark.conf.set(LISTING_CONF, str(LISTING_TASKS))


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    On a cluster this is ``spark.checkpoint.dir``, which must name storage every
    executor can reach.  Only a local session without that setting gets a fresh
    folder of its own, and the setting is then recorded on the session.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="orderflow-")
        spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, empty folder under the shared root for one run of a job."""
    root = shared_root(spark)
    path = os.path.join(root, f"{label}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=False)
    return path
