"""Jobs that compute listening metrics from ``user_logs``."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.models.segments import ListenerSegments, build_listening_style_features
from lapsewatch.operators import listening, sketches
from lapsewatch.plans.features import usage_rollup
from lapsewatch.sources.storage import checkpoint, new_scratch_path
from lapsewatch.sources.tables import read_table, table_path, write_table


def avg_listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subscriber's average number of listening sessions per month, an early churn indicator."""
    return listening.sessions_per_month(_read_logs(spark, data_dir))


def monthly_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subscriber's listening days and time per month, with the month-over-month trend."""
    return listening.monthly_trend(_read_logs(spark, data_dir))


def listening_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each subscriber's streaks of consecutive listening days and the gaps between them."""
    return listening.compute_streaks(_read_logs(spark, data_dir))


def rolling_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 7-day and 28-day usage for every subscriber and listening day."""
    return listening.compute_rolling_usage(_read_logs(spark, data_dir))


def active_subscribers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active subscriber counts for every day."""
    return listening.count_active_subscribers(_read_logs(spark, data_dir))


def approx_active_subscribers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write compact daily sketches and use them to estimate distinct listeners per day, week, month and overall."""
    path = table_path(
        output_dir or new_scratch_path(spark, "sketches"), "daily_listeners"
    )
    return sketches.estimate_listeners_by_period(
        write_table(
            sketches.build_daily_listener_sketches(_read_logs(spark, data_dir)), path
        )
    )


def approx_returning_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly retention: how many of each week's listeners returned in each later week."""
    return sketches.estimate_weekly_retention(
        checkpoint(sketches.build_weekly_listener_sketches(_read_logs(spark, data_dir)))
    )


def listener_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster subscribers into six listening segments for targeted offers, and save the cluster centres."""
    features = checkpoint(build_listening_style_features(usage_rollup(spark, data_dir)))
    model = ListenerSegments.fit(features)
    write_table(
        model.table(spark),
        table_path(
            output_dir or new_scratch_path(spark, "segments"), "segment_centres"
        ),
    )
    return model.assign(features)


def _read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_logs")
