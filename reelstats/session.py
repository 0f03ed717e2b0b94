"""SparkSession configuration and utilities."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if a downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column makes building large plans slow.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 12


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the default configuration, extended or overridden by ``conf``."""
    builder = SparkSession.builder.appName("reelstats").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session_for_observation(spark: SparkSession) -> SparkSession:
    """Clone the session and its configuration for DataFrames that use an ``Observation``.

    In Spark 4.1, using an ``Observation`` makes a session non-serializable. MLlib classifiers
    reference their session in their training summary, so they would then fail task serialization.
    """
    return SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it starts no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the task count a stage needs to saturate the cluster and keep partitions small."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results."""
    return map_concurrently(spark, lambda step: step(), steps)


def map_concurrently(
    spark: SparkSession,
    func: Callable,
    items: Iterable,
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list:
    """Apply ``func`` to each item on up to ``max_workers`` threads, so their Spark jobs overlap."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def get_job_concurrency(
    spark: SparkSession, tasks_per_job: int, tasks_per_core: int = 2
) -> int:
    """Return how many jobs to run concurrently. Large jobs run sequentially to save memory.

    The default is two tasks per core, because iterative jobs leave cores idle between stages.
    """
    task_capacity = tasks_per_core * spark.sparkContext.defaultParallelism
    return min(max(task_capacity // tasks_per_job, 1), MAX_CONCURRENT_JOBS)
