"""Shared working directory for checkpoints and for the output of jobs run without a target.

The directory is set by ``spark.checkpoint.dir``. Results are read from it lazily, so this module
never deletes its contents. Configure a retention policy to clean it up.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from ridemill.sources.files import join_path
from ridemill.sources.tables import write_table


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's shared directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="ridemill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return join_path(get_shared_dir(spark), f"ridemill/{prefix}-{uuid.uuid4().hex}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage with a checkpoint that survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, prefix: str) -> DataFrame:
    """Like ``checkpoint``, but write large DataFrames as Parquet for compression and column pruning."""
    return write_table(df, make_unique_path(df.sparkSession, prefix))
