"""Jobs that compute membership and revenue metrics from ``payments``."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators import memberships, revenue
from lapsewatch.sources.storage import new_scratch_path
from lapsewatch.sources.tables import read_table, read_tables, table_path, write_table


def membership_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each subscriber's purchases into membership spells, with a 30-day renewal grace period."""
    return memberships.build_spells(_read_payments(spark, data_dir))


def monthly_subscriber_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report opening, new, reactivated, churned and closing member counts and the churn rate per month."""
    return memberships.subscriber_flow(_read_payments(spark, data_dir))


def membership_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate first-membership survival by sign-up channel, treating active memberships as right-censored."""
    return memberships.first_spell_survival(
        *read_tables(spark, data_dir, "payments", "members")
    )


def lapse_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive and write churn labels for past months. Churn means no renewal within 30 days of expiry."""
    path = table_path(output_dir or new_scratch_path(spark, "labels"), "lapse_labels")
    return write_table(
        memberships.monthly_labels(_read_payments(spark, data_dir)),
        path,
        partition_by=["month_start"],
    )


def renewal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive renewal features from each subscriber's purchase sequence."""
    return memberships.renewal_habits(_read_payments(spark, data_dir))


def usage_before_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare usage in the two 14-day windows before each cancellation, to see whether a drop precedes it."""
    return memberships.listening_before_cancellations(
        *read_tables(spark, data_dir, "payments", "user_logs")
    )


def usage_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute usage to the plan active on each day, and report usage without an active membership."""
    return memberships.listening_by_plan(
        *read_tables(spark, data_dir, "user_logs", "payments")
    )


def promo_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion rate from a free promotion to a paid purchase within 60 days."""
    return revenue.compute_promotion_conversion(_read_payments(spark, data_dir))


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and cumulative revenue per subscriber for each monthly cohort of new payers."""
    return revenue.compute_cohort_metrics(_read_payments(spark, data_dir))


def lifetime_value_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a subscriber's discounted future revenue from payment recency and frequency."""
    return revenue.compute_state_values(_read_payments(spark, data_dir))


def _read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payments")
