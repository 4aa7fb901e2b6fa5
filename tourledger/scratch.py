"""Store intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import atexit
import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _get_local_temp_dir() -> str:
    """Create a local temporary directory that is removed on process exit."""
    temp_dir = tempfile.TemporaryDirectory(
        prefix="tourledger-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def _get_scratch_dir(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a session on one machine may leave that unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not sc.getCheckpointDir():
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or _get_local_temp_dir())
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return (
        f"{_get_scratch_dir(spark).rstrip('/')}/tourledger/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write the DataFrame to a scratch path as Parquet and read it back.

    Unlike `checkpoint`, this allows downstream column pruning and gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame, truncating its lineage and freezing any non-deterministic results."""
    _get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_count(
    df: DataFrame, flag: str | None = None
) -> tuple[DataFrame, int]:
    """Checkpoint and count rows in a single job. If `flag` is given, count only rows where that column is true."""
    observation = Observation()
    checkpointed = checkpoint(
        df.observe(
            observation, (F.count_if(flag) if flag else F.count("*")).alias("row_count")
        )
    )
    return checkpointed, observation.get["row_count"]
