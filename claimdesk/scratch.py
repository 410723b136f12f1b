"""Persist intermediate results to shared storage so that they survive executor loss."""

import re
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from claimdesk.session import SMALL_FILE_SETTINGS, session_settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def unique_name() -> str:
    """Generate a unique directory name that sorts chronologically."""
    return f"{time.strftime('%Y%m%dT%H%M%SZ', time.gmtime())}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Name a new folder under the shared folder that the cluster gives in ``spark.checkpoint.dir``."""
    return f"{_get_checkpoint_folder(spark)}/{prefix}-{unique_name()}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back.

    Besides truncating lineage, this gives the planner accurate size statistics, so that it can choose
    between a broadcast join and a shuffle join.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, "rows")
    with session_settings(spark, SMALL_FILE_SETTINGS):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint an aggregate for reuse. Cheaper than ``materialize``, but provides no size statistics."""
    _get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def _get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the application's checkpoint directory, initializing it on first use."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if not checkpoint_dir:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
                )
            # Local mode runs on a single machine, so a local temp directory is enough.
            checkpoint_dir = tempfile.mkdtemp(prefix="claimdesk-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()
