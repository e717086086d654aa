"""Helpers for reading Parquet file streams and starting streaming queries."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from lapsewatch.sources.batches import VersionedTables, TableTransaction
from lapsewatch.sources.tables import declared_schema, table_path

FILES_PER_BATCH = 1000

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_folder_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``, using the declared schema of ``table``."""
    return (
        file_stream_reader(spark, files_per_batch)
        .schema(declared_schema(table))
        .parquet(folder)
    )


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream a table in place, reading its existing files and then any new ones.

    Each file is read once, so the table must be append-only: add new files rather than rewriting existing ones.
    """
    # File sources need a directory or a glob. This glob matches only the table, whether a directory or a single file.
    glob_pattern = table_path(data_dir, f"{{{table}}}")
    reader = file_stream_reader(spark, files_per_batch).schema(declared_schema(table))
    return reader.option("basePath", data_dir).parquet(glob_pattern)


def file_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Create a file stream reader. Overrides ``maxFileAge``, whose default skips files a week older than the newest."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def start(
    stream: DataFrame,
    folder: str,
    handle_batch: Callable[[DataFrame, int], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``handle_batch`` on each micro-batch, resuming from the checkpoint under ``folder``.

    With a ``trigger_interval``, such as "5 minutes", the query keeps running; otherwise it stops after processing
    all available data. On restart, Spark replays the unfinished batch with the same batch ID, so handlers must be
    idempotent. Aggregations emit only updated keys, and keep their state in RocksDB rather than on the heap unless
    the session configures another state store.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{folder}/progress"
    )
    with _temporary_conf_default(stream.sparkSession, _STATE_STORE_SETTING, _ROCKSDB):
        return writer.foreachBatch(handle_batch).trigger(**trigger).start()


def start_versioned_updates(
    stream: DataFrame,
    folder: str,
    update: Callable[[DataFrame, TableTransaction], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Like :func:`start`, for a stream without keyed state that updates the tables in ``folder`` once per batch."""
    store = VersionedTables(stream.sparkSession, folder)
    return start(
        stream,
        folder,
        lambda batch_df, batch_id: store.apply(
            str(batch_id), partial(update, batch_df)
        ),
        trigger_interval,
    )


@contextmanager
def _temporary_conf_default(
    spark: SparkSession, key: str, value: str
) -> Iterator[None]:
    """Temporarily set a config key if it is unset. A query started inside the block keeps the value afterwards."""
    was_unset = spark.conf.get(key, None) is None
    if was_unset:
        spark.conf.set(key, value)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(key)
