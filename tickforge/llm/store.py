"""Keeping intermediate tables on shared storage, so that lost executors cost a re-read and not a recomputation."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tickforge.session import checkpoint_dir

RELEASE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a single-machine session without one gets its own temporary folder.

    On a cluster a missing folder is an error, as machines can't read each other's temporary files.
    """
    found = checkpoint_dir(spark)
    if not found:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tickforge-"))
        found = checkpoint_dir(spark)
    return found.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A path on shared storage that nothing uses yet."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read from there by all later steps.

    The shuffle files behind it are released as soon as it is written, so a job
    of many steps needs the disk of its largest step and not that of their sum.
    """
    spark = df.sparkSession
    shared_dir(spark)
    before = spark.conf.get(RELEASE, None)
    spark.conf.set(RELEASE, "true")
    try:  # a new plan, as each plan takes the setting when it is made
        return df.select("*").checkpoint(eager=True)
    finally:
        spark.conf.unset(RELEASE) if before is None else spark.conf.set(RELEASE, before)


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
