"""Jobs that build the master table and model features from the four ingested tables."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.models.features import CATEGORICAL, FeatureDeriver, FeatureDeriverModel
from lapsewatch.operators import master, rollups
from lapsewatch.operators.profiles import category_dictionary
from lapsewatch.sources.storage import checkpoint, new_scratch_path
from lapsewatch.sources.tables import read_table, read_tables, table_path, write_table

log = logging.getLogger(__name__)

MONTH_ENDS = (date(2024, 1, 31), date(2024, 2, 29), date(2024, 3, 31))


class InvalidDatesError(ValueError):
    """Raised in strict mode when a numeric date is not a valid calendar date."""


def anchor_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the snapshot date and trend cutoff that all features depend on, with row counts per period."""
    return rollups.summarize_reference_dates(
        *read_tables(spark, data_dir, "payments", "user_logs")
    )


def payment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend, plans, cancellations, promotions and recency for each subscriber with a payment."""
    return rollups.aggregate_payment_measures(
        rollups.to_payment_partials(read_table(spark, data_dir, "payments"))
    )


def usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate overall, earlier and recent listening for each subscriber in the logs."""
    return rollups.usage_measures(
        rollups.usage_parts(read_table(spark, data_dir, "user_logs"))
    )


def read_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 per-subscriber measures without materialising them."""
    return master.subscriber_measures(
        *read_tables(spark, data_dir, "payments", "user_logs")
    )


def plan_master(
    spark: SparkSession, data_dir: str, measures: DataFrame | None = None
) -> DataFrame:
    """Return the master table without materialising it, optionally using precomputed measures."""
    measures = read_measures(spark, data_dir) if measures is None else measures
    return master.master_table(
        *read_tables(spark, data_dir, "train", "members"), measures
    )


def build_master(
    spark: SparkSession,
    data_dir: str,
    path: str,
    strict: bool = False,
    extra_columns: bool = False,
) -> tuple[DataFrame, int]:
    """Overwrite the master table at ``path`` and return it with its row count.

    Invalid dates are logged and treated as missing; with ``strict`` they raise ``InvalidDatesError`` before anything
    is written. With ``extra_columns``, any additional label and profile columns are kept.
    """
    labels, members = read_tables(
        spark, data_dir, "train", "members", extra_columns=extra_columns
    )
    payments, logs = read_tables(spark, data_dir, "payments", "user_logs")
    latest_dates = {}
    for table, latest_day, invalid_count in rollups.audit_dates(
        payments, logs
    ).collect():
        latest_dates[table] = F.lit(latest_day).cast("date")
        if invalid_count and strict:
            raise InvalidDatesError(
                f"{table} has {invalid_count} rows with an impossible date."
            )
        if invalid_count:
            log.warning(
                "%s has %d rows with an impossible date; they count as undated.",
                table,
                invalid_count,
            )

    measures = master.subscriber_measures(
        payments, logs, latest_dates["payments"], latest_dates["user_logs"]
    )
    master_df = write_table(master.master_table(labels, members, measures), path)
    row_count = master_df.count()
    log.info(
        "The master table has %d rows and %d columns.",
        row_count,
        len(master_df.columns),
    )
    return master_df, row_count


def master_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build and write the training table: labels joined to profiles and payment, listening and trend measures."""
    path = table_path(
        output_dir or new_scratch_path(spark, "features"), "master_features"
    )
    return build_master(spark, data_dir, path, strict)[0]


def derive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the master table into model input: impute age, clean categories and add ten derived features."""
    master_df = checkpoint(plan_master(spark, data_dir))
    return FeatureDeriver().fit(master_df).transform(master_df)


def scoring_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare model input for unlabelled members, using only saved state fitted on the training data."""
    train_df, scoring_df = _read_training_and_scoring_rows(spark, data_dir)
    path = f"{output_dir or new_scratch_path(spark, 'features')}/feature_state"
    FeatureDeriver().fit(train_df).write().overwrite().save(path)
    return FeatureDeriverModel.load(path).transform(
        master.join_measures(scoring_df, read_measures(spark, data_dir))
    )


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every categorical feature level with its code, flagging levels unseen in training."""
    train_df, scoring_df = _read_training_and_scoring_rows(spark, data_dir)
    deriver = FeatureDeriver().fit(train_df)
    train_df, scoring_df = deriver.transform(
        train_df.filter(master.has_label())
    ), deriver.transform(scoring_df)
    return category_dictionary(
        train_df, scoring_df, [name for name in CATEGORICAL if name in train_df.columns]
    )


def point_in_time_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Sequence[date] = MONTH_ENDS,
) -> DataFrame:
    """Write labelled subscribers' measures as of each of ``dates``, for leakage-free backtests."""
    labels, payments, logs = read_tables(
        spark, data_dir, "train", "payments", "user_logs"
    )
    snapshot_keys = (
        labels.select("msno")
        .dropna()
        .distinct()
        .withColumn("as_of", F.explode(F.lit(sorted(set(dates)))))
    )
    snapshots = master.join_measures(
        snapshot_keys, master.measures_as_of(payments, logs, dates), ["msno", "as_of"]
    )
    path = table_path(output_dir or new_scratch_path(spark, "features"), "snapshots")
    return write_table(snapshots, path, partition_by=["as_of"])


def _read_training_and_scoring_rows(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return labels joined to profiles, and the unlabelled profiles. Fitting feature state needs no measures."""
    labels, members = read_tables(spark, data_dir, "train", "members")
    return master.join_labels_to_profiles(labels, members), master.unlabelled_members(
        members, labels
    )
