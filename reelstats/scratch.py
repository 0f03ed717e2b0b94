"""Persist intermediate results to shared storage so that they survive executor loss."""

import atexit
import gc
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager, suppress

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, Row, SparkSession

from reelstats.sources.files import get_fs_and_path

_EXIT_STACK = ExitStack()
atexit.register(_EXIT_STACK.close)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="reelstats-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/reelstats-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, truncating its lineage."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def trigger_spark_cleanup(spark: SparkSession) -> None:
    """Trigger garbage collection so Spark removes unreferenced shuffle files and cached blocks.

    Spark only detects them during driver GC, which rarely runs on an idle driver.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def collect_and_release(df: DataFrame) -> list[Row]:
    """Collect a small result and immediately clean up its shuffle dependencies."""
    rows = df.collect()
    df.rdd.cleanShuffleDependencies(blocking=True)
    return rows


@contextmanager
def staging_area(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes a DataFrame as Parquet until the context exits.

    Data is written to a new, uniquely named directory. Only that directory is deleted on exit.
    """
    staging_dir = new_scratch_path(spark)
    fs, hadoop_path = get_fs_and_path(spark, staging_dir)
    fs.mkdirs(hadoop_path)

    def stage(df: DataFrame) -> DataFrame:
        path = f"{staging_dir}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield stage
    finally:
        # Cleanup is best effort: it must not fail the job or mask the original exception.
        with suppress(Py4JError, ConnectionError):
            fs.delete(hadoop_path, True)


def scratch_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a temporary Parquet table that is deleted at process exit.

    Unlike :func:`checkpoint`, this gives readers column pruning and size statistics.
    """
    stage = _EXIT_STACK.enter_context(staging_area(df.sparkSession))
    return stage(df)
