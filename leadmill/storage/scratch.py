"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from leadmill.storage.folder import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder in the checkpoint directory, deleted when the application exits."""
    folder = Folder(spark, _get_checkpoint_root(spark)).claim_subfolder(
        f"{prefix}-{uuid4().hex}"
    )
    folder.remove_at_exit()
    return folder.uri


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write the DataFrame to scratch space and read it back, so it is computed only once.

    This truncates the lineage like a checkpoint, but also gives Spark accurate size statistics
    and allows column pruning in downstream reads.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, prefix)
    df.write.mode("append").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] not in ("local", "local-cluster"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="leadmill-"))
    return sc.getCheckpointDir()
