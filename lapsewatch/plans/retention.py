"""Jobs for the retention team: churn breakdowns, revenue at risk and campaign targeting."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators import listening, retention, revenue
from lapsewatch.plans.features import derive_features, plan_master
from lapsewatch.sources.storage import new_scratch_path
from lapsewatch.sources.tables import read_table, read_tables, table_path, write_table


def churn_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate for every combination of city, sign-up channel and age group, with all subtotals."""
    return retention.build_segment_cube(derive_features(spark, data_dir))


def churn_by_recency_and_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate by the two main risk indicators: days since the last payment and recent usage."""
    return retention.warning_sign_grid(plan_master(spark, data_dir))


def recently_inactive_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List subscribers who have an active membership but have stopped listening."""
    return retention.find_inactive_paying_subscribers(
        *read_tables(spark, data_dir, "user_logs", "payments")
    )


def declining_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """List subscribers who still listen, but at less than half their earlier daily rate."""
    return listening.find_declining_subscribers(
        read_table(spark, data_dir, "user_logs")
    )


def campaign_targets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select and write the top 5% of scored subscribers by churn risk in each city."""
    targets = retention.top_risk_per_city(
        *read_tables(spark, data_dir, "past_scores", "members")
    )
    return write_table(
        targets,
        table_path(
            output_dir or new_scratch_path(spark, "campaign"), "campaign_targets"
        ),
    )


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly revenue at risk from predicted churn, by plan length."""
    return revenue.revenue_at_risk_by_plan(
        *read_tables(spark, data_dir, "payments", "past_scores")
    )
