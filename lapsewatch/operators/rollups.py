"""Per-subscriber payment and listening measures.

Raw rows are first converted to partial aggregates (``parts``): a subscriber, a day and additive metrics.
Merging is associative and commutative, so the same code supports full rebuilds, incremental refreshes and
streaming. All aggregates combine map-side before the shuffle, so even a skewed key, such as a shared account
with a third of the rows, produces only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.activity import daily_play_total, promo_flag
from lapsewatch.functions.cleaning import (
    finite,
    parse_yyyymmdd,
    sum_columns,
    total,
    truncate_to_long,
)
from lapsewatch.functions.dates import trend_cutoff
from lapsewatch.operators.joins import union_by_name

_PAYMENT_METRICS = ("transactions", "paid", "plan_days", "plans", "cancels", "promos")
_USAGE_METRICS = ("secs", "unique_songs", "songs", "finished_songs", "log_rows")


def to_payment_partials(payments: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert each payment row to a partial aggregate, passing through the ``keep`` columns."""
    paid = finite("actual_amount_paid")
    plan_days = finite("payment_plan_days")
    return payments.select(
        "msno",
        *keep,
        parse_yyyymmdd("transaction_date").alias("day"),
        F.col("payment_method_id").isNotNull().cast("long").alias("transactions"),
        paid.alias("paid"),
        plan_days.alias("plan_days"),
        plan_days.isNotNull().cast("long").alias("plans"),
        finite("is_cancel").alias("cancels"),
        promo_flag(paid).alias("promos"),
    )


def usage_parts(logs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert each log row to a partial aggregate, passing through the ``keep`` columns."""
    return logs.select(
        "msno",
        *keep,
        parse_yyyymmdd("date").alias("day"),
        finite("total_secs").alias("secs"),
        finite("num_unq").alias("unique_songs"),
        daily_play_total().alias("songs"),
        finite("num_100").alias("finished_songs"),
        F.lit(1).cast("long").alias("log_rows"),
    )


def latest_day(df: DataFrame, date_col: Column | str = "day") -> Column:
    """Return the maximum date in ``df`` as a scalar subquery."""
    return df.agg(F.max(date_col)).scalar()


def merge_payment_parts(parts: DataFrame, keys: Sequence[str] = ("msno",)) -> DataFrame:
    """Merge partial aggregates into one row per key, summing the metrics and keeping the latest date."""
    return parts.groupBy(*keys).agg(
        F.max("day").alias("day"), *sum_columns(*_PAYMENT_METRICS)
    )


def merge_usage_parts(parts: DataFrame) -> DataFrame:
    """Compact partial aggregates to at most 18 rows per subscriber, keeping the detail later batches need.

    The trend cutoff only advances, so all earlier days merge into one row. The 16 days starting at the
    cutoff stay separate because they may still move to the earlier period. Undated rows also stay separate.
    """
    day = F.col("day")
    clamped_day = F.when(
        day.isNotNull(), F.greatest(day, F.date_sub(trend_cutoff(latest_day(parts)), 1))
    )
    return (
        parts.withColumn("day", clamped_day)
        .groupBy("msno", "day")
        .agg(*sum_columns(*_USAGE_METRICS))
    )


def aggregate_payment_measures(
    parts: DataFrame,
    snapshot_date: Column | None = None,
    keys: Sequence[str] = ("msno",),
) -> DataFrame:
    """Aggregate spend, plans, cancellations, promotions and recency per subscriber.

    Recency is relative to ``snapshot_date``, which defaults to the latest date in ``parts``, including null-id rows.
    """
    snapshot_date = latest_day(parts) if snapshot_date is None else snapshot_date
    return merge_payment_parts(parts.filter(F.col("msno").isNotNull()), keys).select(
        *keys,
        F.col("transactions").alias("total_transactions"),
        F.coalesce("paid", F.lit(0.0)).alias("total_payment"),
        F.try_divide("plan_days", "plans").alias("avg_plan_days"),
        truncate_to_long(F.coalesce("cancels", F.lit(0.0))).alias("total_cancel_count"),
        F.col("promos").alias("promo_transaction_count"),
        F.datediff(snapshot_date, "day")
        .cast("long")
        .alias("days_since_last_transaction"),
        F.col("day").alias("last_transaction_date"),
    )


def usage_measures(
    parts: DataFrame, latest: Column | None = None, keys: Sequence[str] = ("msno",)
) -> DataFrame:
    """Compute overall, earlier and recent listening measures per subscriber in a single aggregation.

    The periods are split at the trend cutoff for ``latest``, which defaults to the latest date in ``parts``.
    The ``active_days`` measures count dated log rows, not distinct dates.
    """
    latest = latest_day(parts) if latest is None else latest
    is_recent = F.col("recent")
    log_rows = F.col("log_rows")
    secs = F.col("secs")
    return (
        parts.filter(F.col("msno").isNotNull())
        .withColumn("recent", F.col("day") >= trend_cutoff(latest))
        .groupBy(*keys)
        .agg(
            total(secs).alias("total_secs_played"),
            truncate_to_long(total("unique_songs")).alias("total_unique_songs"),
            truncate_to_long(total("songs")).alias("total_songs_played"),
            truncate_to_long(total("finished_songs")).alias("total_songs_100_percent"),
            total(F.when(is_recent.isNotNull(), log_rows)).alias("active_days"),
            total(F.when(~is_recent, log_rows)).alias("active_days_first_half"),
            total(F.when(~is_recent, secs)).alias("total_secs_first_half"),
            total(F.when(is_recent, log_rows)).alias("active_days_second_half"),
            total(F.when(is_recent, secs)).alias("total_secs_second_half"),
        )
    )


def audit_dates(payments: DataFrame, logs: DataFrame) -> DataFrame:
    """Return each table's latest valid date (``latest``) and count of rows with an invalid date (``impossible``)."""
    is_invalid = (
        F.col("day").isNull() & F.col("number").isNotNull() & ~F.isnan("number")
    )
    invalid_count = total(F.when(is_invalid, F.col("n"))).alias("impossible")
    return union_by_name(
        _count_rows_by_date(df, date_col).agg(
            F.lit(name).alias("table"), F.max("day").alias("latest"), invalid_count
        )
        for name, df, date_col in (
            ("payments", payments, "transaction_date"),
            ("user_logs", logs, "date"),
        )
    )


def summarize_reference_dates(payments: DataFrame, logs: DataFrame) -> DataFrame:
    """Return one row with the measures' reference dates, log row counts per period and undated row counts."""
    payment_dates = _count_rows_by_date(payments, "transaction_date")
    log_dates = _count_rows_by_date(logs, "date")
    day = F.col("day")
    row_count = F.col("n")
    is_recent = F.col("recent")
    undated_count = total(F.when(day.isNull(), row_count))
    summaries = [
        payment_dates.agg(
            F.max(day).alias("snapshot_date"), undated_count.alias("payments_undated")
        ),
        log_dates.withColumn("recent", day >= trend_cutoff(latest_day(log_dates))).agg(
            F.max(day).alias("latest_activity_date"),
            trend_cutoff(F.max(day)).alias("trend_cutoff"),
            total(F.when(~is_recent, row_count)).alias("logs_first_half"),
            total(F.when(is_recent, row_count)).alias("logs_second_half"),
            undated_count.alias("logs_undated"),
        ),
    ]
    columns = ["snapshot_date", *summaries[1].columns, "payments_undated"]
    return union_by_name(summaries).agg(*(F.max(name).alias(name) for name in columns))


def _count_rows_by_date(df: DataFrame, date_col: str) -> DataFrame:
    """Count rows by raw date ``number`` and add the parsed ``day``. Each distinct value is parsed only once."""
    counts = df.groupBy(F.col(date_col).alias("number")).agg(F.count("*").alias("n"))
    return counts.withColumn("day", parse_yyyymmdd("number"))
