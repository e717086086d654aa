"""Data quality jobs that check the inputs and features before training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.operators import profiling, quality, sketches
from lapsewatch.operators.master import (
    LABEL,
    MEASURES,
    join_measures,
    has_label,
    join_labels_to_profiles,
    unlabelled_members,
)
from lapsewatch.plans.features import plan_master, read_measures
from lapsewatch.sources.storage import checkpoint
from lapsewatch.sources.tables import (
    FEEDS,
    required_columns,
    read_table,
    read_tables,
    require_columns,
    table_path,
)


def validate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate the grain or value ranges that feature engineering assumes.

    Raise an error if a required column is missing or has the wrong type.
    """
    tables = [spark.read.parquet(table_path(data_dir, feed)) for feed in FEEDS]
    for feed, table in zip(FEEDS, tables):
        require_columns(table, required_columns(feed), f"Table {feed}")
    return quality.count_rule_failures(*tables)


def key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report subscriber key coverage across the inputs, and the master table's join fan-out from duplicate keys."""
    return quality.summarize_key_coverage(*read_tables(spark, data_dir, *FEEDS))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every numeric master column by churn class, to detect missing values and outliers."""
    master = checkpoint(plan_master(spark, data_dir).drop("msno"))
    return profiling.describe_by_class(
        master, ["bd", "registration_init_time", *MEASURES]
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the measures and the label, to find redundant features."""
    return profiling.correlations(plan_master(spark, data_dir), [LABEL, *MEASURES])


def feature_auc_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's univariate AUC, to find weak features and label leakage."""
    return profiling.single_feature_auc(plan_master(spark, data_dir), MEASURES)


def usage_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift in the logs by comparing value distributions before the trend cutoff with those on or after it."""
    return profiling.listening_drift(read_table(spark, data_dir, "user_logs"))


def scoring_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each measure's distribution between the training rows and the unlabelled members to be scored.

    A large shift means that validation metrics say little about how well the model ranks those members.
    """
    labels, members = read_tables(spark, data_dir, "train", "members")
    training = (
        join_labels_to_profiles(labels, members)
        .filter(has_label())
        .select("msno", F.lit(False).alias("scored"))
    )
    scoring = unlabelled_members(members, labels).select(
        "msno", F.lit(True).alias("scored")
    )
    features = join_measures(
        training.unionByName(scoring), read_measures(spark, data_dir)
    )
    shift = profiling.distribution_shift(features, F.col("scored"), MEASURES)
    return shift.toDF("feature", "training_rows", "scoring_rows", "ks", "psi")


def approx_listening_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly percentiles of daily listening time, to set outlier thresholds."""
    return sketches.estimate_monthly_quantiles(read_table(spark, data_dir, "user_logs"))


def approx_shared_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter accounts whose share of the log rows distorts the usage features, using bounded memory."""
    return sketches.find_heavy_hitters(read_table(spark, data_dir, "user_logs"))
