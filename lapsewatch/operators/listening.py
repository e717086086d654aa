"""Time-series metrics for listening activity.

Logs are aggregated to a daily or monthly grain per subscriber before any window function is applied.
Window partition size is therefore bounded by the date range, even for a high-volume shared account.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.activity import LOG_NUMERIC_COLUMNS, daily_play_total
from lapsewatch.functions.cleaning import (
    finite,
    evaluate_once,
    parse_yyyymmdd,
    sum_columns,
    total,
)
from lapsewatch.functions.dates import TREND_DAYS, month_start, month_diff
from lapsewatch.functions.ratios import trend_ratio
from lapsewatch.operators.rollups import latest_day
from lapsewatch.sources.storage import checkpoint

ROLLING_DAYS = (7, 28)
ACTIVE_DAYS = (1, 7, 30)
DECLINE_RATIO = 0.5


def dated_logs(logs: DataFrame) -> DataFrame:
    """Keep rows with a non-null subscriber ID and a valid date, adding the parsed date as ``day``."""
    parsed = logs.withColumn("day", evaluate_once(parse_yyyymmdd("date")))
    return parsed.filter(F.col("msno").isNotNull() & F.col("day").isNotNull())


def aggregate_daily_listening(logs: DataFrame) -> DataFrame:
    """Aggregate the row count (``log_rows``) and finite seconds (``secs``) per subscriber and ``day``."""
    aggregations = F.count("*").alias("log_rows"), total(finite("total_secs")).alias(
        "secs"
    )
    return dated_logs(logs).groupBy("msno", "day").agg(*aggregations)


def deduplicate_daily_logs(logs: DataFrame) -> DataFrame:
    """Deduplicate redelivered log records and aggregate to one row per subscriber and day."""
    deduplicated = (
        dated_logs(logs)
        .groupBy(
            "msno",
            F.col("day").alias("log_date"),
            *(finite(name).alias(name) for name in LOG_NUMERIC_COLUMNS),
        )
        .agg(F.count("*").alias("deliveries"))
    )
    return deduplicated.groupBy("msno", "log_date").agg(
        *sum_columns("deliveries"),
        F.count("*").alias("records"),
        *sum_columns("total_secs", "num_unq", "num_100"),
        F.sum(daily_play_total()).alias("total_songs_daily"),
    )


def aggregate_monthly_listening(logs: DataFrame) -> DataFrame:
    """Aggregate listening days and seconds per subscriber and active month.

    Each month's dates are encoded as a bitmap, which gives an exact distinct count in a single shuffle.
    """
    return (
        dated_logs(logs)
        .groupBy("msno", month_start("day").alias("month_start"))
        .agg(
            F.expr("bigint(bit_count(bit_or(shiftleft(1L, day(day)))))").alias(
                "listening_days"
            ),
            total(finite("total_secs")).alias("total_secs"),
        )
    )


def distinct_listening_dates(logs: DataFrame) -> DataFrame:
    """Return distinct ``msno`` and ``day`` pairs, partitioned by subscriber for downstream windows.

    Dates are encoded as bitmaps, 64 days per row, during both shuffles.
    """
    bitmaps = (
        dated_logs(logs)
        .groupBy("msno", F.expr("unix_date(day) & ~63").alias("block"))
        .agg(F.expr("bit_or(shiftleft(1L, unix_date(day) & 63))").alias("bits"))
    )
    return (
        bitmaps.repartition("msno")
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .filter(F.getbit("bits", "offset") == 1)
        .select(
            "msno", F.date_from_unix_date(F.col("block") + F.col("offset")).alias("day")
        )
    )


def monthly_trend(logs: DataFrame) -> DataFrame:
    """Compute monthly listening trends from each subscriber's first month, zero-filling inactive months."""
    month_window = Window.partitionBy("msno").orderBy("month_start")
    last_month = month_start(latest_day(dated_logs(logs)))
    fill_end = F.coalesce(
        F.add_months(F.lead("month_start").over(month_window), -1), last_month
    )
    is_active = F.col("months_later") == 0
    months = (
        aggregate_monthly_listening(logs)
        .withColumn("silent_months", month_diff(fill_end, "month_start"))
        .withColumn("months_later", F.explode(F.sequence(F.lit(0), "silent_months")))
        .select(
            "msno",
            F.add_months("month_start", "months_later").alias("month_start"),
            *(
                F.when(is_active, F.col(name)).otherwise(0).alias(name)
                for name in ("listening_days", "total_secs")
            ),
        )
    )
    previous_secs = F.lag("total_secs").over(month_window)
    return months.withColumns(
        {
            "avg_days_per_month": F.avg("listening_days").over(month_window),
            "secs_ratio": F.when(
                previous_secs.isNotNull(),
                trend_ratio(F.col("total_secs"), previous_secs),
            ),
        }
    )


def sessions_per_month(logs: DataFrame) -> DataFrame:
    """Compute each subscriber's average monthly sessions and the ratio of the latest month to that average.

    The logs have no time of day, so a session is a day with listening activity. The average covers the
    subscriber's first month through the latest month in the logs, so inactive months lower it.
    """
    last_month = month_start(latest_day(dated_logs(logs)))
    totals = (
        aggregate_monthly_listening(logs)
        .withColumn("months_ago", month_diff(last_month, "month_start"))
        .groupBy("msno")
        .agg(
            F.sum("listening_days").alias("sessions"),
            (F.max("months_ago") + 1).alias("months_observed"),
            F.count("*").cast("int").alias("active_months"),
            total(F.when(F.col("months_ago") == 0, F.col("listening_days"))).alias(
                "latest_month_sessions"
            ),
        )
    )
    average = F.col("sessions") / F.col("months_observed")
    return totals.withColumns(
        {
            "avg_sessions_per_month": average,
            "latest_to_average": F.col("latest_month_sessions") / average,
        }
    )


def compute_streaks(logs: DataFrame) -> DataFrame:
    """Summarize each subscriber's consecutive-day listening streaks and inactive periods (gaps and islands)."""
    day_window = Window.partitionBy("msno").orderBy("day")
    dates = distinct_listening_dates(logs)
    streaks = (
        dates.select(
            "*",
            (F.unix_date("day") - F.row_number().over(day_window)).alias("streak"),
            (F.datediff("day", F.lag("day").over(day_window)) - 1).alias("silence"),
        )
        .groupBy("msno", "streak")
        .agg(
            F.count("*").alias("length"),
            F.max("day").alias("end"),
            F.max("silence").alias("silence"),
        )
        .withColumn("idle", F.datediff(latest_day(dates), "end"))
    )
    return streaks.groupBy("msno").agg(
        F.sum("length").alias("listening_days"),
        F.count("*").alias("streaks"),
        F.max("length").alias("longest_streak"),
        F.coalesce(F.max("silence"), F.lit(0)).cast("long").alias("longest_silence"),
        total(F.when(F.col("idle") == 0, F.col("length"))).alias("current_streak"),
        F.min("idle").cast("long").alias("idle_days"),
    )


def compute_rolling_usage(logs: DataFrame) -> DataFrame:
    """Compute seconds and active days over the trailing 7 and 28 calendar days per subscriber and active day."""
    day_window = Window.partitionBy("msno").orderBy("day_number")
    frames = {days: day_window.rangeBetween(1 - days, 0) for days in ROLLING_DAYS}
    return (
        aggregate_daily_listening(logs)
        .withColumn("day_number", F.unix_date("day"))
        .select(
            "msno",
            F.col("day").alias("log_date"),
            F.col("secs").alias("secs_1d"),
            *(
                F.sum("secs").over(frame).alias(f"secs_{days}d")
                for days, frame in frames.items()
            ),
            *(
                F.count("*").over(frame).alias(f"days_{days}d")
                for days, frame in frames.items()
            ),
        )
    )


def count_active_subscribers(logs: DataFrame) -> DataFrame:
    """Compute exact daily, weekly and monthly active subscriber counts for every calendar day.

    Each listening day starts an activity interval that lasts until the subscriber's next listening day or
    the end of the period. A subscriber's intervals never overlap, so counting them gives a distinct subscriber
    count, and they can be pre-aggregated by start date and length before being exploded into calendar days.
    """
    day_window = Window.partitionBy("msno").orderBy("day")
    max_days = max(ACTIVE_DAYS)
    intervals = checkpoint(
        distinct_listening_dates(logs)
        .select(
            "day",
            F.least(
                F.datediff(F.lead("day").over(day_window), "day"), F.lit(max_days)
            ).alias("length"),
            F.lag("day").over(day_window).isNull().alias("is_first"),
        )
        .groupBy("day", "length")
        .agg(
            F.count("*").alias("subscribers"), F.count_if("is_first").alias("newcomers")
        )
    )
    age = F.col("age")
    counts = (
        intervals.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("length") - 1))
        )
        .groupBy(F.date_add("day", age).alias("log_date"))
        .agg(
            *(
                F.sum(F.when(age < days, F.col("subscribers"))).alias(f"active_{days}d")
                for days in ACTIVE_DAYS
            ),
            F.sum(F.when(age == 0, F.col("newcomers"))).alias("first_seen"),
        )
    )
    date_range = intervals.agg(
        F.min("day").alias("first"),
        F.datediff(F.max("day"), F.min("day")).alias("days"),
    )
    date_spine = date_range.withColumn("age", F.explode(F.sequence(F.lit(0), "days")))
    daily = (
        date_spine.select(F.date_add("first", age).alias("log_date"))
        .join(counts, "log_date", "left")
        .fillna(0)
    )
    return daily.withColumn(
        "stickiness", F.try_divide("active_1d", f"active_{max_days}d")
    )


def find_declining_subscribers(logs: DataFrame) -> DataFrame:
    """Find active subscribers whose recent daily listening rate is less than half their earlier rate.

    Rates and the least-squares ``slope`` cover every calendar day in the logs' date range. Inactive days
    contribute zero to the underlying sums, so a single aggregation without gap filling is enough.
    """
    day = parse_yyyymmdd("date")
    date_range = logs.agg(
        F.struct(
            F.max(day).alias("end"),
            (F.datediff(F.max(day), F.min(day)) + 1).alias("days"),
        )
    )
    date_range = date_range.scalar()
    days = date_range["days"].cast("double")
    recent_days = TREND_DAYS + 1
    secs = finite("total_secs")
    days_ago = F.col("days_ago")
    totals = (
        dated_logs(logs)
        .withColumns(
            {"days_ago": F.datediff(date_range["end"], "day"), "middle": (days - 1) / 2}
        )
        .groupBy("msno")
        .agg(
            total(F.when(days_ago >= recent_days, secs)).alias("earlier"),
            total(F.when(days_ago < recent_days, secs)).alias("recent"),
            total(secs * (F.col("middle") - days_ago)).alias("moment"),
        )
    )
    earlier = F.try_divide("earlier", F.greatest(days - recent_days, F.lit(0)))
    recent = F.col("recent") / recent_days
    return totals.filter((recent > 0) & (recent < earlier * DECLINE_RATIO)).select(
        "msno",
        earlier.alias("earlier_daily_secs"),
        recent.alias("recent_daily_secs"),
        (recent / earlier).alias("rate_ratio"),
        (F.col("moment") / (days * (days * days - 1) / 12)).alias("slope"),
    )
