"""Scratch space on the cluster's shared storage, where results survive executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from channelmill.session import is_local
from channelmill.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory in local mode only."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if is_local(spark):
        return tempfile.gettempdir()
    raise ValueError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty subfolder of the shared folder, deleted when the application exits."""
    return files.create_temp_folder(spark, get_shared_folder(spark), purpose)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute `rows` once and truncate their lineage by writing them to the shared folder.

    Unlike a checkpoint, a Parquet table has a known size and supports column pruning, so
    downstream joins are planned with accurate statistics.
    """
    spark = rows.sparkSession
    location = f"{create_scratch_folder(spark, purpose)}/rows"
    rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(location)
