"""Revenue at risk, cohort revenue, promotion conversion and subscriber lifetime value."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.cleaning import sum_columns, total
from lapsewatch.functions.dates import month_start, month_diff
from lapsewatch.functions.risk import HIGH_RISK
from lapsewatch.operators.memberships import dated_payments
from lapsewatch.operators.rollups import latest_day
from lapsewatch.operators.scores import get_latest_scores
from lapsewatch.sources.tables import create_small_dataframe

DAYS_PER_MONTH = 30
CONVERSION_DAYS = 60

# State space bounds and monthly discount factor for the lifetime-value model.
MAX_RECENCY = 12
MAX_FREQUENCY = 3
MONTHLY_DISCOUNT = 0.99


def revenue_at_risk_by_plan(payments: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute monthly revenue and score-weighted expected loss by subscribers' current plan length."""
    current_plans = (
        dated_payments(payments)
        .filter(
            (F.col("is_cancel") == 0) & (F.col("paid") > 0) & (F.col("plan_days") > 0)
        )
        .groupBy("msno")
        .agg(F.max(F.struct("day", "paid", "plan_days")).alias("purchase"))
        .select("msno", "purchase.*")
    )
    score = F.col("score")
    monthly_value = DAYS_PER_MONTH * F.col("paid") / F.col("plan_days")
    return (
        current_plans.join(get_latest_scores(scores), "msno", "left")
        .groupBy("plan_days")
        .agg(
            F.count("*").alias("subscribers"),
            F.count_if(score.isNull()).alias("unscored"),
            F.count_if(score > HIGH_RISK).alias("high_risk"),
            F.sum(monthly_value).alias("monthly_revenue"),
            total(monthly_value * score).alias("expected_loss"),
        )
    )


def compute_cohort_metrics(payments: DataFrame) -> DataFrame:
    """Compute retention and cumulative revenue per subscriber by monthly cohort and cohort age in months."""
    cleaned = dated_payments(payments)
    cohort_activity = (
        cleaned.groupBy("msno", month_start("day").alias("month"))
        .agg(F.bool_or(F.col("paid") > 0).alias("pays"), *sum_columns("paid"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("msno")))
        .groupBy("cohort_month", month_diff("month", "cohort_month").alias("age"))
        .agg(
            F.count("*").alias("present"),
            F.count_if("pays").alias("payers"),
            total("paid").alias("revenue"),
        )
    )
    cohort_window = Window.partitionBy("cohort_month")
    age_window = cohort_window.orderBy("age")
    end_age = F.coalesce(
        F.lead("age").over(age_window) - 1,
        month_diff(month_start(latest_day(cleaned)), "cohort_month"),
    )
    cohort_months = cohort_activity.withColumns(
        {"cohort_size": F.first("present").over(age_window), "until": end_age}
    ).withColumn("months_since", F.explode(F.sequence("age", "until")))
    payers, revenue = (
        F.when(F.col("months_since") == F.col("age"), F.col(name)).otherwise(0)
        for name in ("payers", "revenue")
    )
    cumulative_revenue = F.sum(revenue).over(cohort_window.orderBy("months_since"))
    return cohort_months.select(
        "cohort_month",
        "months_since",
        "cohort_size",
        payers.alias("payers"),
        (payers / F.col("cohort_size")).alias("retention"),
        revenue.alias("revenue"),
        (cumulative_revenue / F.col("cohort_size")).alias("value_per_subscriber"),
    )


def compute_promotion_conversion(payments: DataFrame) -> DataFrame:
    """Compute the 60-day conversion rate from a subscriber's first free purchase to a paid one."""
    purchase_days = (
        dated_payments(payments)
        .filter((F.col("is_cancel") == 0) & (F.col("paid") >= 0))
        .select("msno", "day", (F.col("paid") == 0).alias("is_free"))
        .distinct()
    )
    promo_day = F.min(F.when(F.col("is_free"), F.col("day"))).over(
        Window.partitionBy("msno")
    )
    days_since_promo = F.when(~F.col("is_free"), F.datediff("day", "promo_day"))
    subscribers = (
        purchase_days.withColumn("promo_day", promo_day)
        .dropna()
        .groupBy("msno", "promo_day")
        .agg(
            (F.count_if(days_since_promo <= 0) > 0).alias("paid_before"),
            F.min(
                F.when(days_since_promo.between(1, CONVERSION_DAYS), days_since_promo)
            ).alias("days_to_pay"),
        )
    )
    return subscribers.groupBy(
        month_start("promo_day").alias("promo_month"), "paid_before"
    ).agg(
        F.count("*").alias("subscribers"),
        F.count("days_to_pay").alias("converted"),
        (F.count("days_to_pay") / F.count("*")).alias("conversion_rate"),
        F.avg("days_to_pay").alias("mean_days_to_pay"),
    )


def count_monthly_transitions(payments: DataFrame) -> DataFrame:
    """Count the monthly transitions out of each payment (``recency``, ``frequency``) state.

    ``moves`` counts all transitions, ``renewals`` counts those into a paid month, and ``revenue`` sums their payments.
    Intervals between paid months are aggregated first, so only that small table is exploded into months.
    """
    paid_transactions = dated_payments(payments).filter(F.col("paid") > 0)
    month_window = Window.partitionBy("msno").orderBy("month")
    interval_end = F.coalesce(
        F.lead("month").over(month_window), month_start(latest_day(paid_transactions))
    )
    intervals = (
        paid_transactions.groupBy("msno", month_start("day").alias("month"))
        .agg(*sum_columns("paid"))
        .select(
            F.least(F.row_number().over(month_window), F.lit(MAX_FREQUENCY)).alias(
                "frequency"
            ),
            month_diff(interval_end, "month").alias("months"),
            F.lead("paid").over(month_window).alias("revenue"),
        )
        .filter(F.col("months") > 0)
        .groupBy("frequency", "months")
        .agg(
            F.count("*").alias("moves"),
            F.count("revenue").alias("renewals"),
            *sum_columns("revenue")
        )
    )
    is_last_month = F.col("waited") == F.col("months") - 1
    return (
        intervals.withColumn(
            "waited", F.explode(F.sequence(F.lit(0), F.col("months") - 1))
        )
        .groupBy(F.least("waited", F.lit(MAX_RECENCY)).alias("recency"), "frequency")
        .agg(
            *sum_columns("moves"),
            *(
                total(F.when(is_last_month, F.col(name))).alias(name)
                for name in ("renewals", "revenue")
            )
        )
    )


def compute_state_values(
    payments: DataFrame, discount: float = MONTHLY_DISCOUNT
) -> DataFrame:
    """Compute discounted future revenue per state by modelling monthly transitions as a Markov chain.

    Spark counts the transitions. The driver then solves a linear system with one equation per state (at most 39).
    """
    states = sorted(count_monthly_transitions(payments).collect())
    state_index = {
        (state.recency, state.frequency): i for i, state in enumerate(states)
    }
    coefficients = np.eye(len(states))
    for i, state in enumerate(states):
        renewed_state = (0, min(state.frequency + 1, MAX_FREQUENCY))
        unpaid_state = (min(state.recency + 1, MAX_RECENCY), state.frequency)
        for next_state, count in (
            (renewed_state, state.renewals),
            (unpaid_state, state.moves - state.renewals),
        ):
            if next_state in state_index:
                coefficients[i, state_index[next_state]] -= (
                    discount * count / state.moves
                )
    expected_revenues = [state.revenue / state.moves for state in states]
    lifetime_values = np.linalg.solve(coefficients, expected_revenues).tolist()
    return create_small_dataframe(
        payments.sparkSession,
        [
            (*state[:3], revenue, value)
            for state, revenue, value in zip(states, expected_revenues, lifetime_values)
        ],
        "recency int, frequency int, moves bigint, next_revenue double, lifetime_value double",
    )
