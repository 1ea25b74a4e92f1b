"""Session settings and the shared work area.

Jobs that write tables or cut lineage do so under the folder named by the
session's ``spark.checkpoint.dir``. On a cluster that folder must be shared
storage; the library never invents a machine-local folder there. Only a
local-mode session without the setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with
# partition coalescing and skew-join splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime settings the jobs assume, leaving others untouched."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def work_dir(spark: SparkSession) -> str:
    """Return the shared work folder, from ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a new temporary folder so
    tests and single-machine runs work; any other session must name one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder for this job to write to"
        )
    path = tempfile.mkdtemp(prefix="menagerie-work-")
    spark.conf.set("spark.checkpoint.dir", path)
    sc.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of one job, under the shared work folder."""
    return f"{work_dir(spark)}/menagerie/{label}/{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to size range partitioning."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
