"""Shared streaming utilities: query startup, deduplication and idempotent sinks.

Spark replays the last micro-batch on restart, so every sink here produces the same table whether a
batch is applied once or twice. No job sets a watermark, because late data must never be dropped.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelstats.scratch import staging_area
from reelstats.sources.keyed_table import KeyedTable
from reelstats.sources.versions import BatchLog
from reelstats.sources.workspace import Workspace

# State never expires, so keep it on disk in RocksDB and checkpoint only each batch's changes.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    writer: DataStreamWriter,
    workspace: Workspace,
    name: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query, resuming from its checkpoint.

    With an ``interval`` such as ``"1 minute"``, the query runs indefinitely on a processing-time
    trigger. Otherwise, it processes all available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.trigger(**trigger).option(
        "checkpointLocation", workspace.stream_path(name)
    )
    conf = workspace.spark.conf
    unset_keys = [key for key in STATE_STORE_CONF if conf.get(key, None) is None]
    # A query copies the session config at startup, so the config can be restored afterwards.
    try:
        for key in unset_keys:
            conf.set(key, STATE_STORE_CONF[key])
        return writer.start()
    finally:
        for key in unset_keys:
            conf.unset(key)


def deduplicate_within_batches(stream_df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, ahead of ``dropDuplicates``.

    Stateful deduplication requires a shuffle and a state store lookup for every row. This step
    reduces that work at the cost of a Python round trip, so use it only when most rows are
    duplicates.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema)


def build_append_sink(stream_df: DataFrame, path: str) -> DataStreamWriter:
    """Build a sink that appends to a Parquet table. Its metadata log hides uncommitted files."""
    return stream_df.writeStream.format("parquet").option("path", path)


def build_upsert_sink(
    stream_df: DataFrame,
    table: KeyedTable,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataStreamWriter:
    """Build a sink that upserts each batch's changed rows, after an optional ``transform``."""
    table.create_if_absent()

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.upsert_small(transform(batch_df) if transform else batch_df)

    return stream_df.writeStream.outputMode("update").foreachBatch(upsert_batch)


def build_response_sink(
    requests_df: DataFrame, log: BatchLog, transform: Callable[[DataFrame], DataFrame]
) -> DataStreamWriter:
    """Build a sink that applies ``transform`` to each batch and appends the result exactly once."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materializing the batch runs its stateful operators exactly once, even if the append is
        # skipped, and lets the transform use adaptive query execution.
        with staging_area(log.spark) as stage:
            staged_df = stage(batch_df)
            log.append_once(batch_id, lambda: transform(staged_df))

    return requests_df.writeStream.foreachBatch(append_batch)
