"""Incremental join of the payment and log streams to find listening activity after a cancellation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapsewatch.functions.cleaning import finite, total
from lapsewatch.operators.joins import union_by_name
from lapsewatch.operators.listening import dated_logs
from lapsewatch.operators.memberships import dated_payments
from lapsewatch.session import run_concurrently
from lapsewatch.sources.batches import AppendTable, DatePartitionedTable
from lapsewatch.sources.storage import checkpoint, new_scratch_path
from lapsewatch.streaming.runtime import FILES_PER_BATCH, start, read_table_stream

FOLLOW_UP_DAYS = 7

_MATCH_SCHEMA = "msno string, cancel_date date, day date, secs double"


def start_listening_after_cancel(
    payments: DataFrame,
    logs: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each listening day in the week after a cancellation to ``folder/matches``.

    Either side can arrive arbitrarily late, so a stream-stream join would keep every raw log row in state
    indefinitely, with all of a shared account's rows in one task. Instead, each batch is aggregated by subscriber
    and day, stored, and joined incrementally: new listening with all cancellations, and prior listening with new
    cancellations. Both history tables are pruned to the date partitions that can match the batch.
    """
    spark = logs.sparkSession
    cancellations, listening = (
        DatePartitionedTable(spark, f"{folder}/{name}")
        for name in ("cancellations", "listening")
    )
    matches = AppendTable(spark, f"{folder}/matches")
    cancelled = dated_payments(payments).filter(F.col("is_cancel") == 1)
    events = union_by_name(
        [
            cancelled.select("msno", "day", F.lit(True).alias("is_cancellation")),
            dated_logs(logs).select(
                "msno",
                "day",
                F.lit(False).alias("is_cancellation"),
                finite("total_secs").alias("secs"),
            ),
        ]
    )

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_events = checkpoint(
            batch_df.groupBy("is_cancellation", "day", "msno").agg(
                total("secs").alias("secs")
            )
        )
        batch_cancels = daily_events.filter("is_cancellation").select("msno", "day")
        batch_listening = daily_events.filter("NOT is_cancellation")
        dates = daily_events.select("is_cancellation", "day").distinct().collect()
        cancel_dates, listening_dates = (
            {row.day for row in dates if row.is_cancellation == flag}
            for flag in (True, False)
        )

        prior_cancels = cancellations.read(
            batch_cancels.schema,
            cancel_dates | _adjacent_week_dates(listening_dates, -1),
            batch_id,
        ).distinct()
        prior_listening = listening.read(
            batch_listening.schema, _adjacent_week_dates(cancel_dates, 1), batch_id
        )
        new_cancels = batch_cancels.join(
            prior_cancels, batch_cancels.columns, "left_anti"
        )
        new_matches = union_by_name(
            [
                _join_cancellations_to_listening(
                    union_by_name([prior_cancels, new_cancels]), batch_listening
                ),
                _join_cancellations_to_listening(new_cancels, prior_listening),
            ]
        )
        matches.append(new_matches, batch_id)
        run_concurrently(
            spark,
            lambda: cancellations.append(batch_cancels, batch_id),
            lambda: listening.append(batch_listening, batch_id),
        )

    return start(events, folder, match_batch, trigger_interval)


def read_listening_after_cancel(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored matches, aggregated to one row per cancellation."""
    return (
        AppendTable(spark, f"{folder}/matches")
        .read(_MATCH_SCHEMA)
        .groupBy("msno", "cancel_date")
        .agg(
            F.min("day").alias("first_listened"),
            F.count_distinct("day").alias("listening_days"),
            F.sum("secs").alias("total_secs"),
        )
    )


def stream_listening_after_cancel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Find subscribers who cancelled but listened in the following week, for win-back offers."""
    folder = output_dir or new_scratch_path(spark, "winback")
    payments, logs = (
        read_table_stream(spark, data_dir, table, files_per_batch)
        for table in ("payments", "user_logs")
    )
    start_listening_after_cancel(payments, logs, folder).awaitTermination()
    return read_listening_after_cancel(spark, folder)


def _adjacent_week_dates(dates: set[date], direction: int) -> set[date]:
    """Return all dates in the week after (``direction=1``) or before (``direction=-1``) any of ``dates``."""
    ordinals = {
        day.toordinal() + direction * offset
        for day in dates
        for offset in range(1, FOLLOW_UP_DAYS + 1)
    }
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if ordinal <= date.max.toordinal()
    }


def _join_cancellations_to_listening(
    cancellations: DataFrame, listening: DataFrame
) -> DataFrame:
    """Join cancellations to the next week's listening, exploding the dates to turn a range join into an equi-join."""
    follow_up_dates = F.array(
        *(F.date_add("cancel_date", offset) for offset in range(1, FOLLOW_UP_DAYS + 1))
    )
    exploded = cancellations.withColumnRenamed("day", "cancel_date").withColumn(
        "day", F.explode(follow_up_dates)
    )
    return exploded.join(listening, ["msno", "day"]).select(
        "msno", "cancel_date", "day", "secs"
    )
