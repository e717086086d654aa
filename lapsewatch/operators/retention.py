"""Churn breakdowns by segment and target lists for retention campaigns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.cleaning import parse_yyyymmdd, total
from lapsewatch.functions.dates import TREND_DAYS
from lapsewatch.functions.profiles import bucketize
from lapsewatch.operators.listening import distinct_listening_dates
from lapsewatch.operators.master import LABEL, has_label
from lapsewatch.operators.memberships import with_profile_column
from lapsewatch.operators.ordering import with_positions
from lapsewatch.operators.rollups import latest_day
from lapsewatch.operators.scores import get_latest_scores

SEGMENTS = ("city", "registered_via", "age_group")

# Band labels mapped to their exclusive upper bounds.
RECENCY_BANDS = {"none": 0, "0-7": 8, "8-30": 31, "31-60": 61}
ACTIVITY_BANDS = {"0": 1, "1-3": 4, "4-9": 10}


def build_segment_cube(
    features: DataFrame, segments: Sequence[str] = SEGMENTS
) -> DataFrame:
    """Compute the churn rate for every segment combination and subtotal; "*" marks a rolled-up column."""
    labelled = features.filter(has_label())
    segment_totals = labelled.groupBy(*segments).agg(
        F.count("*").alias("n"),
        F.sum(LABEL).alias("churned"),
        total(F.when(F.col(LABEL) == 1, F.col("total_payment"))).alias("paid"),
    )
    cube = segment_totals.cube(*segments).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("n").alias("row_count"),
        F.sum("churned").alias("churners"),
        F.sum("paid").alias("churned_payment"),
    )
    churn_rate = F.col("churners") / F.col("row_count")
    return cube.fillna("*", list(segments)).select(
        "rolled_up",
        *segments,
        "row_count",
        "churners",
        churn_rate.alias("churn_rate"),
        F.try_divide(churn_rate, labelled.agg(F.avg(LABEL)).scalar()).alias("lift"),
        "churned_payment",
    )


def warning_sign_grid(master: DataFrame) -> DataFrame:
    """Compute the churn rate by payment recency band and recent listening activity band."""
    band_stats = (
        master.filter(has_label())
        .groupBy(
            bucketize(F.col("days_since_last_transaction"), RECENCY_BANDS, "61+").alias(
                "recency_band"
            ),
            bucketize(F.col("active_days_second_half"), ACTIVITY_BANDS, "10+").alias(
                "activity_band"
            ),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.sum(LABEL).alias("churners"),
            F.avg(LABEL).alias("churn_rate"),
        )
    )
    # The unpartitioned window is safe because the grid has at most 20 rows.
    return band_stats.withColumn(
        "share_of_churners",
        F.try_divide("churners", F.sum("churners").over(Window.partitionBy())),
    )


def find_inactive_paying_subscribers(logs: DataFrame, payments: DataFrame) -> DataFrame:
    """Return subscribers with an unexpired membership who last listened before the trend cutoff."""
    reference_date = latest_day(logs, parse_yyyymmdd("date"))
    inactive = (
        distinct_listening_dates(logs)
        .groupBy("msno")
        .agg(
            F.max("day").alias("last_active_date"), F.count("*").alias("listening_days")
        )
        .withColumn("idle_days", F.datediff(reference_date, "last_active_date"))
        .filter(F.col("idle_days") > TREND_DAYS)
    )
    is_cancel = F.col("is_cancel")
    membership_status = payments.groupBy("msno").agg(
        F.max(F.when(is_cancel == 0, parse_yyyymmdd("membership_expire_date"))).alias(
            "paid_until"
        ),
        F.max(F.when(is_cancel == 1, parse_yyyymmdd("transaction_date"))).alias(
            "cancelled_on"
        ),
    )
    return inactive.join(
        membership_status.filter(F.col("paid_until") >= reference_date), "msno"
    ).select(
        "msno",
        "last_active_date",
        "idle_days",
        "listening_days",
        "paid_until",
        F.coalesce(
            F.col("cancelled_on") >= F.col("last_active_date"), F.lit(False)
        ).alias("has_cancelled"),
    )


def top_risk_per_city(
    scores: DataFrame, members: DataFrame, one_in_n: int = 20
) -> DataFrame:
    """Return the top ``1 / one_in_n`` of each city's scored subscribers by risk, regardless of city size."""
    scores_with_city = with_profile_column(get_latest_scores(scores), members, "city")
    ranked = with_positions(scores_with_city, ["city"], [F.desc("score"), "msno"])
    return ranked.filter(
        (F.col("position") - 1) * one_in_n < F.col("group_size")
    ).selectExpr(
        "msno",
        "city",
        "score",
        "position AS risk_rank",
        "group_size AS city_subscribers",
    )
