"""Membership spells, lapses and renewals derived from payments, with related listening metrics.

Payments are aggregated per subscriber and day or month first, so the date range bounds every window partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.cleaning import (
    finite,
    evaluate_once,
    parse_yyyymmdd,
    sum_columns,
    total,
)
from lapsewatch.functions.dates import month_start, month_diff
from lapsewatch.functions.profiles import MISSING_LEVEL
from lapsewatch.operators.intervals import merge_intervals
from lapsewatch.operators.joins import union_by_name
from lapsewatch.operators.listening import aggregate_daily_listening
from lapsewatch.operators.rollups import latest_day

# A membership that is renewed within this many days of its expiry has not lapsed.
GRACE_DAYS = 30
UNKNOWN_PLAN = -1.0

# Inclusive lookback ranges, in days before a cancellation.
FORTNIGHTS = {"recent": (14, 1), "earlier": (28, 15)}


def dated_payments(payments: DataFrame) -> DataFrame:
    """Keep rows with a subscriber ID and valid date, adding cleaned ``day``, ``expiry``, ``paid``, ``plan_days``."""
    cleaned = payments.select(
        "*",
        evaluate_once(parse_yyyymmdd("transaction_date")).alias("day"),
        parse_yyyymmdd("membership_expire_date").alias("expiry"),
        finite("actual_amount_paid").alias("paid"),
        finite("payment_plan_days").alias("plan_days"),
    )
    return cleaned.filter(F.col("msno").isNotNull() & F.col("day").isNotNull())


def filter_purchases(payments: DataFrame) -> DataFrame:
    """Keep valid non-cancellation payments that expire on or after their transaction date."""
    purchases = (
        dated_payments(payments)
        .filter(F.col("is_cancel") == 0)
        .withColumn("expiry", evaluate_once(F.col("expiry")))
    )
    return purchases.filter(F.col("expiry") >= F.col("day"))


def get_cancellations(payments: DataFrame) -> DataFrame:
    """Return the distinct ``msno`` and ``day`` pairs with a cancellation."""
    return (
        dated_payments(payments)
        .filter(F.col("is_cancel") == 1)
        .select("msno", "day")
        .distinct()
    )


def snapshot_date(payments: DataFrame) -> Column:
    """Return the latest valid transaction date in the table."""
    return latest_day(payments, parse_yyyymmdd("transaction_date"))


def with_profile_column(
    subscribers: DataFrame, members: DataFrame, column: str
) -> DataFrame:
    """Join a profile column onto subscriber-level rows, taking the minimum if there are multiple profiles."""
    profile_values = members.groupBy("msno").agg(F.min(column).alias(column))
    return subscribers.join(profile_values, "msno", "left").fillna(
        {column: MISSING_LEVEL}
    )


def build_spells(payments: DataFrame) -> DataFrame:
    """Merge purchases into continuous membership spells, marked ``lapsed`` once the grace period has passed."""
    purchase_days = filter_purchases(payments).groupBy(
        "msno", F.col("day").alias("start_date")
    )
    return merge_intervals(
        purchase_days.agg(F.max("expiry").alias("end_date")), GRACE_DAYS
    ).select(
        "msno",
        F.col("number").alias("spell_no"),
        "start_date",
        "end_date",
        F.col("pieces").alias("purchase_days"),
        (F.datediff(snapshot_date(payments), "end_date") > GRACE_DAYS).alias("lapsed"),
    )


def subscriber_flow(payments: DataFrame) -> DataFrame:
    """Compute monthly opening, new, reactivated, churned and closing subscriber counts, and the churn rate."""
    start_month = month_start("start_date")
    lapse_month = F.when(F.col("lapsed"), month_start("end_date"))
    start_type = F.when(F.col("spell_no") == 1, "joined").otherwise("returned")
    lapse_type = F.when(start_month < lapse_month, "lost_from_opening").otherwise(
        "lost_newcomers"
    )
    event_types = ("joined", "returned", "lost_from_opening", "lost_newcomers")
    event_counts = (
        build_spells(payments)
        .select(
            F.stack(F.lit(2), start_month, start_type, lapse_month, lapse_type).alias(
                "month", "kind"
            )
        )
        .dropna()
        .groupBy("month")
        .agg(*(F.count_if(F.col("kind") == name).alias(name) for name in event_types))
    )

    # The unpartitioned window is safe because there is only one row per calendar month from here on.
    month_window = Window.orderBy("month")
    fill_end = F.coalesce(
        F.add_months(F.lead("month").over(month_window), -1),
        month_start(snapshot_date(payments)),
    )
    months = (
        event_counts.withColumn("quiet_months", month_diff(fill_end, "month"))
        .withColumn("later", F.explode(F.sequence(F.lit(0), "quiet_months")))
        .select(
            F.add_months("month", "later").alias("month"),
            *(
                F.when(F.col("later") == 0, F.col(name)).otherwise(0).alias(name)
                for name in event_types
            ),
        )
    )
    lost = F.col("lost_from_opening") + F.col("lost_newcomers")
    net_change = F.col("joined") + F.col("returned") - lost
    closing = F.sum(net_change).over(month_window)
    return months.select(
        F.col("month").alias("month_start"),
        (closing - net_change).alias("opening"),
        "joined",
        "returned",
        lost.alias("lost"),
        closing.alias("closing"),
        F.try_divide("lost_from_opening", closing - net_change).alias("churn_rate"),
    )


def first_spell_survival(
    payments: DataFrame, members: DataFrame, group_col: str = "registered_via"
) -> DataFrame:
    """Estimate Kaplan-Meier survival of first spells by ``group_col``. Ongoing spells are right-censored."""
    duration = F.datediff(F.least("end_date", snapshot_date(payments)), "start_date")
    first_spells = (
        build_spells(payments)
        .filter(F.col("spell_no") == 1)
        .withColumn("duration_days", duration)
    )
    counts = (
        with_profile_column(first_spells, members, group_col)
        .groupBy(group_col, "duration_days")
        .agg(F.count("*").alias("ended"), F.count_if("lapsed").alias("lapses"))
    )
    group_window = Window.partitionBy(group_col)
    at_risk = (
        F.sum("ended")
        .over(group_window.orderBy(F.desc("duration_days")))
        .alias("at_risk")
    )
    survival = F.product(1 - F.col("lapses") / F.col("at_risk")).over(
        group_window.orderBy("duration_days")
    )
    risk_table = counts.select(group_col, "duration_days", at_risk, "lapses").filter(
        F.col("lapses") > 0
    )
    return risk_table.withColumn("survival", survival)


def monthly_labels(payments: DataFrame) -> DataFrame:
    """Derive a churn label per subscriber and expiry month, for months whose grace period has passed.

    Only a purchase that expires in a later month can extend a month's last expiry. The earliest renewal is
    therefore a running minimum over the subscriber's later months, which avoids a self-join.
    """
    expiry_months = (
        filter_purchases(payments)
        .groupBy("msno", month_start("expiry").alias("month_start"))
        .agg(F.max("expiry").alias("expiry_date"), F.min("day").alias("bought_on"))
    )
    month_desc_window = Window.partitionBy("msno").orderBy(F.desc("month_start"))
    next_purchase_date = F.min("bought_on").over(
        month_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    renewed_on = F.when(
        F.datediff(next_purchase_date, "expiry_date") <= GRACE_DAYS, next_purchase_date
    )
    return (
        expiry_months.select(
            "msno", "month_start", "expiry_date", renewed_on.alias("renewed_on")
        )
        .filter(
            F.datediff(snapshot_date(payments), F.last_day("month_start")) > GRACE_DAYS
        )
        .withColumn("is_churn", F.col("renewed_on").isNull().cast("long"))
    )


def renewal_habits(payments: DataFrame) -> DataFrame:
    """Summarize gaps, late renewals, plan changes and price cuts between a subscriber's consecutive purchase days."""
    purchase_cols = ("plan_days", "paid", "expiry")
    day_window = Window.partitionBy("msno").orderBy("day")
    daily_purchases = (
        dated_payments(payments)
        .filter(F.col("is_cancel") == 0)
        .groupBy("msno", "day")
        .agg(*(F.max(name).alias(name) for name in purchase_cols))
        .withColumn("before", F.lag(F.struct("day", *purchase_cols)).over(day_window))
    )
    gap_days = F.datediff("day", "before.day")
    is_same_plan = F.col("plan_days") == F.col("before.plan_days")
    return daily_purchases.groupBy("msno").agg(
        F.count("*").alias("purchase_days"),
        F.avg(gap_days).alias("mean_gap_days"),
        F.max(gap_days).alias("max_gap_days"),
        F.count_if(F.col("day") > F.col("before.expiry")).alias("late_renewals"),
        F.count_if(~is_same_plan).alias("plan_changes"),
        F.count_if(is_same_plan & (F.col("paid") < F.col("before.paid"))).alias(
            "price_cuts"
        ),
    )


def listening_before_cancellations(payments: DataFrame, logs: DataFrame) -> DataFrame:
    """Aggregate listening activity over the two 14-day periods before each cancellation.

    Cancellations and listening days are unioned into one timeline per subscriber and aggregated with
    lookback windows, which avoids a range join.
    """
    cancellations = get_cancellations(payments).withColumn(
        "is_cancellation", F.lit(True)
    )
    daily_listening = aggregate_daily_listening(logs).join(
        cancellations.select("msno"), "msno", "left_semi"
    )
    timeline = union_by_name(
        [cancellations, daily_listening.withColumn("listened_on", F.col("day"))]
    )

    day_window = Window.partitionBy("msno").orderBy("day_number")
    frames = {
        name: day_window.rangeBetween(-start, -end)
        for name, (start, end) in FORTNIGHTS.items()
    }
    lookback_metrics = timeline.withColumn("day_number", F.unix_date("day")).select(
        "msno",
        F.col("day").alias("cancel_date"),
        "is_cancellation",
        *(
            F.count("listened_on").over(frame).alias(f"{name}_days")
            for name, frame in frames.items()
        ),
        *(
            F.sum("secs").over(frame).alias(f"{name}_secs")
            for name, frame in frames.items()
        ),
        F.max("listened_on")
        .over(day_window.rangeBetween(Window.unboundedPreceding, -1))
        .alias("last_listened"),
    )
    return lookback_metrics.filter("is_cancellation").drop("is_cancellation").fillna(0)


def listening_by_plan(logs: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate monthly listening by the most recently purchased plan and its status on the listening day.

    This is an as-of join: purchases are ordered before same-day listening rows and forward-filled.
    """
    plan_terms = F.struct(
        "expiry", F.coalesce("plan_days", F.lit(UNKNOWN_PLAN)).alias("plan_days")
    )
    plans = (
        filter_purchases(payments)
        .groupBy("msno", "day")
        .agg(F.max(plan_terms).alias("plan"))
    )
    as_of_window = Window.partitionBy("msno").orderBy(
        "day", F.asc_nulls_first("log_rows")
    )
    attributed = (
        union_by_name([plans, aggregate_daily_listening(logs)])
        .withColumn("plan", F.last("plan", ignorenulls=True).over(as_of_window))
        .filter(F.col("log_rows").isNotNull())
    )
    status = F.when(F.col("plan").isNull(), "none").when(
        F.col("day") > F.col("plan.expiry"), "expired"
    )
    keys = {
        "month_start": month_start("day"),
        "status": status.otherwise("covered"),
        "plan_days": F.coalesce("plan.plan_days", F.lit(UNKNOWN_PLAN)),
    }
    per_subscriber = (
        attributed.withColumns(keys)
        .groupBy("msno", *keys)
        .agg(*sum_columns("log_rows", "secs"))
    )
    return per_subscriber.groupBy(*keys).agg(
        *sum_columns("log_rows"),
        F.count("*").alias("subscribers"),
        total("secs").alias("total_secs"),
    )
