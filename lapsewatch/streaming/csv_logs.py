"""Streaming ingestion of listening-log CSV files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapsewatch.functions.cleaning import sum_columns
from lapsewatch.session import run_concurrently
from lapsewatch.sources.batches import AppendTable
from lapsewatch.sources.delivery import feed_from_text, scan_text
from lapsewatch.sources.records import QUARANTINE_SCHEMA, FeedRecords
from lapsewatch.sources.tables import declared_schema
from lapsewatch.streaming.runtime import FILES_PER_BATCH, file_stream_reader, start


def start_csv_ingest(
    spark: SparkSession,
    landing_dir: str,
    folder: str,
    trigger_interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Ingest each file in ``landing_dir`` exactly once, using the batch ingest rules. Files must arrive complete.

    Typed rows go to ``folder/logs``, rejected lines to ``folder/quarantine`` and file names to ``folder/files``.
    """
    logs, quarantine, file_names = (
        AppendTable(spark, f"{folder}/{name}")
        for name in ("logs", "quarantine", "files")
    )

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        feed = feed_from_text(batch_df, landing_dir)
        if feed is None:
            return
        with FeedRecords(feed).classified() as records:
            run_concurrently(
                spark,
                partial(logs.append, records.accepted("file_name"), batch_id),
                partial(quarantine.append, records.rejected(), batch_id),
                partial(file_names.append, feed.file_names(), batch_id),
            )

    return start(
        scan_text(file_stream_reader(spark, files_per_batch), landing_dir),
        folder,
        ingest_batch,
        trigger_interval,
    )


def read_ingested_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ingested log rows with their source file names."""
    schema = f"{declared_schema('user_logs')}, file_name string"
    return AppendTable(spark, f"{folder}/logs").read(schema).drop("loaded_on")


def summarize_ingested_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ingestion statistics per file, including header-only files."""
    accepted = read_ingested_logs(spark, folder).groupBy("file_name")
    rejected = (
        AppendTable(spark, f"{folder}/quarantine")
        .read(QUARANTINE_SCHEMA)
        .groupBy("file_name")
    )
    count_exprs = F.count("*").alias("accepted_rows"), F.count_distinct("msno").alias(
        "subscribers"
    )
    return (
        AppendTable(spark, f"{folder}/files")
        .read("file_name string")
        .join(
            accepted.agg(*count_exprs, *sum_columns("num_100", "total_secs")),
            "file_name",
            "left",
        )
        .join(rejected.agg(F.count("*").alias("rejected_lines")), "file_name", "left")
        .fillna(0)
        .select(
            "file_name",
            "accepted_rows",
            "rejected_lines",
            "subscribers",
            "num_100",
            "total_secs",
        )
    )
