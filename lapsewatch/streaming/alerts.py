"""Inactivity alerts for subscribers who have stopped listening."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapsewatch.operators.intervals import merge_intervals
from lapsewatch.operators.listening import dated_logs
from lapsewatch.sources.storage import new_scratch_path
from lapsewatch.streaming.runtime import FILES_PER_BATCH, read_table_stream
from lapsewatch.streaming.summaries import MaterializedView

INACTIVITY_THRESHOLD_DAYS = 14

_COLUMNS = "last_active_date date, alert_date date, returned_on date"


def active_spans(
    intervals: DataFrame, silent_days: int = INACTIVITY_THRESHOLD_DAYS
) -> DataFrame:
    """Merge listening intervals separated by fewer than ``silent_days`` inactive days."""
    return merge_intervals(intervals.distinct(), silent_days).select(
        "msno", "start_date", "end_date"
    )


def silences(
    intervals: DataFrame, today: Column, silent_days: int = INACTIVITY_THRESHOLD_DAYS
) -> DataFrame:
    """Return one alert, open or closed, per active span followed by at least ``silent_days`` inactive days."""
    returned_on = F.lead("start_date").over(
        Window.partitionBy("msno").orderBy("start_date")
    )
    alerts = active_spans(intervals, silent_days).select(
        "msno",
        F.col("end_date").alias("last_active_date"),
        F.date_add("end_date", silent_days).alias("alert_date"),
        returned_on.alias("returned_on"),
    )
    return alerts.filter(_days_inactive(today) >= silent_days)


def start_inactivity_alerts(
    logs: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
    silent_days: int = INACTIVITY_THRESHOLD_DAYS,
) -> StreamingQuery:
    """Start a query that maintains the ``alerts`` table, including for subscribers with no new events.

    Late data can only shorten a gap, so gaps below the threshold can never trigger an alert and are merged away.
    State is therefore one span per subscriber plus one per alert, and arbitrarily late rows can still correct it.
    """
    daily_intervals = dated_logs(logs).selectExpr(
        "msno", "day AS start_date", "day AS end_date"
    )
    return _build_alerts_view(silent_days).start(
        daily_intervals, folder, trigger_interval
    )


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read open and closed alerts. ``silent_days`` is computed on read to avoid rewriting open alerts every day."""
    alerts = _build_alerts_view().read(spark, folder)
    return alerts.withColumn("silent_days", _days_inactive(F.col("latest_day"))).drop(
        "latest_day"
    )


def stream_inactivity_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Raise an alert when a subscriber has been inactive for 14 days, and close it when they return."""
    folder = output_dir or new_scratch_path(spark, "alerts")
    start_inactivity_alerts(
        read_table_stream(spark, data_dir, "user_logs", files_per_batch), folder
    ).awaitTermination()
    return read_alerts(spark, folder)


def _days_inactive(today: Column) -> Column:
    return F.datediff(
        F.coalesce(F.date_sub("returned_on", 1), today), "last_active_date"
    )


def _build_alerts_view(
    silent_days: int = INACTIVITY_THRESHOLD_DAYS,
) -> MaterializedView:
    def crosses_threshold(previous_day: Column, latest_day: Column) -> Column:
        return F.col("end_date").between(
            F.date_sub(previous_day, silent_days - 1),
            F.date_sub(latest_day, silent_days),
        )

    steps = (
        partial(step, silent_days=silent_days) for step in (active_spans, silences)
    )
    return MaterializedView("alerts", _COLUMNS, "end_date", *steps, crosses_threshold)
