"""SparkSession helpers and the recommended settings for the library's query plans."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Performance tuning for large or skewed input; these settings don't affect results. Queries never
# modify the session config, so apply these yourself if you build your own session.
RECOMMENDED_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Apply top-k limits before the shuffle, for k up to the largest limit served.
    "spark.sql.optimizer.windowGroupLimitThreshold": "5000",
    # Unlike the legacy INT96 default, this encoding has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Use the JVM's Unicode case mappings, since building ICU's tables takes seconds on each executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # A worker holds a whole batch of pages and their items in memory; 100 full ranking lists take about 1 GB.
    "spark.sql.execution.python.udf.maxRecordsPerBatch": "10",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave `master` unset when running under spark-submit."""
    builder = SparkSession.builder.appName("tourledger").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # Streams checkpoint in every micro-batch; let Spark clean up unreferenced checkpoints.
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            **RECOMMENDED_SETTINGS,
            **(settings or {}),
        }
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def run_concurrently[T](
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs don't leave the cluster underutilized."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
