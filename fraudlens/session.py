"""Spark session settings and the shared work folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "fraudlens") -> SparkSession:
    """A session with adaptive execution, UTC session time and the web UI off."""
    return (SparkSession.builder.master(master).appName(app_name)
            .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
            .config("spark.sql.adaptive.skewJoin.enabled", "true")
            .config("spark.sql.session.timeZone", "UTC")
            .config("spark.sql.execution.arrow.pyspark.enabled", "true")
            .config("spark.ui.enabled", "false")
            .config("spark.ui.showConsoleProgress", "false")
            .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
            .config("spark.driver.memory", "16g")
            .getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    On a local master with no setting, a fresh temporary folder is created and set;
    on a cluster the setting is required, since a machine-local folder would not be
    visible to the executors.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(os.path.join(root, "rdd"))
        return root
    if context.getCheckpointDir() is None:
        master = context.master or ""
        if not re.match(r"local(\[|$)", master):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="fraudlens-"))
    return context.getCheckpointDir()


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared work folder, for one run's outputs."""
    return os.path.join(checkpoint_root(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df, name: str = "stage"):
    """Cut a DataFrame's lineage by writing it as a Parquet table in the shared work folder.

    Used where one result feeds several jobs (fits, counts and the final write): the
    upstream plan runs once, and a lost executor re-reads the table instead of
    recomputing the plan. (An eager RDD checkpoint would run the plan twice, once to
    count and once to write.)
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark reads."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)
