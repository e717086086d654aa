"""Daily listening totals from the log stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapsewatch.functions.cleaning import finite, parse_yyyymmdd, total
from lapsewatch.operators.joins import union_by_name
from lapsewatch.sources.batches import AppendTable, VersionedTables, TableTransaction
from lapsewatch.sources.storage import new_scratch_path
from lapsewatch.streaming.runtime import (
    FILES_PER_BATCH,
    start_versioned_updates,
    read_table_stream,
)

MAX_DELAY_DAYS = 7

_METRICS = ("row_count", "subscribers", "total_secs", "num_100", "too_late_rows")


def start_daily_activity(
    logs: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains ``daily_activity``. Undated and too-late rows go to ``output_dir/set_aside``.

    Lateness is based on each row's own arrival date. A watermark would make it depend on batch boundaries.
    Distinct listeners are counted exactly by storing each day's listeners; a batch looks up only the date range
    of its on-time rows, which spans about a week in a live stream.
    """
    listeners = AppendTable(logs.sparkSession, f"{output_dir}/listeners")
    quarantine = AppendTable(logs.sparkSession, f"{output_dir}/set_aside")

    def process_batch(batch_df: DataFrame, txn: TableTransaction) -> None:
        df = batch_df.withColumn("log_date", parse_yyyymmdd("date"))
        on_time = (
            F.datediff(F.coalesce("loaded_on", "log_date"), "log_date")
            <= MAX_DELAY_DAYS
        )
        reason = F.when(on_time.isNull(), "undated").when(~on_time, "too_late")
        quarantine.append(
            df.withColumn("reason", reason).dropna(subset="reason"), txn.number
        )

        sums = (
            F.sum(F.when(on_time, finite(name))).alias(name)
            for name in ("total_secs", "num_100")
        )
        counts = F.count_if(on_time).alias("row_count"), F.count_if(~on_time).alias(
            "too_late_rows"
        )
        batch_totals = txn.write(
            "last_batch",
            df.dropna(subset="log_date").groupBy("log_date").agg(*counts, *sums),
        )

        min_day, max_day = (
            batch_totals.filter(F.col("row_count") > 0)
            .agg(F.min("log_date"), F.max("log_date"))
            .first()
        )
        batch_listeners = (
            df.filter(on_time).select("log_date", "msno").dropna().distinct()
        )
        known_listeners = listeners.read(
            batch_listeners.schema, before=txn.number
        ).filter(F.col("log_date").between(min_day, max_day))
        new_listeners = listeners.append(
            batch_listeners.join(known_listeners, batch_listeners.columns, "left_anti"),
            txn.number,
        )
        new_counts = new_listeners.groupBy("log_date").agg(
            F.count("*").alias("subscribers")
        )
        txn.merge(
            "daily_activity",
            union_by_name([batch_totals, new_counts]),
            _sum_daily_metrics,
        )

    return start_versioned_updates(logs, output_dir, process_batch, trigger_interval)


def stream_daily_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Publish daily listening totals from the log stream, quarantining rows more than a week late."""
    output_path = output_dir or new_scratch_path(spark, "daily-activity")
    start_daily_activity(
        read_table_stream(spark, data_dir, "user_logs", files_per_batch), output_path
    ).awaitTermination()
    return VersionedTables(spark, output_path).read("daily_activity")


def _sum_daily_metrics(figures: DataFrame) -> DataFrame:
    return figures.groupBy("log_date").agg(
        *(total(name).alias(name) for name in _METRICS)
    )
