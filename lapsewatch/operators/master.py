"""Build the master table by joining labels to member profiles and fifteen behavioural measures."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.cleaning import finite, truncate_to_long
from lapsewatch.operators.joins import fan_out_join, skew_join
from lapsewatch.operators.rollups import (
    aggregate_payment_measures,
    to_payment_partials,
    usage_measures,
    usage_parts,
)
from lapsewatch.sources.tables import PROFILE_COLUMNS

LABEL = "is_churn"
PROFILE_COLUMN_NAMES = tuple(PROFILE_COLUMNS)
PAYMENT_MEASURES = (
    "total_transactions",
    "total_payment",
    "avg_plan_days",
    "total_cancel_count",
    "promo_transaction_count",
    "days_since_last_transaction",
)
USAGE_MEASURES = (
    "total_secs_played",
    "total_unique_songs",
    "total_songs_played",
    "total_songs_100_percent",
    "active_days",
    "active_days_first_half",
    "total_secs_first_half",
    "active_days_second_half",
    "total_secs_second_half",
)
MEASURES = PAYMENT_MEASURES + USAGE_MEASURES

# Sentinel for a missing label or payment recency, where 0 is a valid value.
UNKNOWN_VALUE = -1
NO_ACTIVITY_DEFAULTS = {
    **dict.fromkeys(MEASURES, 0),
    "days_since_last_transaction": UNKNOWN_VALUE,
}


def has_label(label_col: str = LABEL) -> Column:
    """Return a predicate that checks whether the label is 0 or 1."""
    return F.col(label_col).isin(0, 1)


def combine_measures(
    payment: DataFrame, usage: DataFrame, keys: Sequence[str] = ("msno",)
) -> DataFrame:
    """Full outer join payment and usage measures. Both are grouped by ``keys``, so no shuffle is needed."""
    return payment.join(usage, list(keys), "full").select(*keys, *MEASURES)


def subscriber_measures(
    payments: DataFrame,
    logs: DataFrame,
    snapshot: Column | None = None,
    log_end: Column | None = None,
) -> DataFrame:
    """Compute measures for subscribers with payments or logs. Each table's latest date may be passed in."""
    return combine_measures(
        aggregate_payment_measures(to_payment_partials(payments), snapshot),
        usage_measures(usage_parts(logs), log_end),
    )


def measures_as_of(
    payments: DataFrame, logs: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Compute point-in-time measures per subscriber and ``as_of`` date.

    A row is included if both its load date and event date are on or before ``as_of``. If either is null,
    only the other is checked. All dates share the same table scans.
    """
    keys = ("msno", "as_of")
    payment = to_payment_partials(payments, keep=["loaded_on"])
    usage = usage_parts(logs, keep=["loaded_on"])
    return combine_measures(
        aggregate_payment_measures(
            _filter_parts_as_of(payment, dates), _latest_day_as_of(payment, dates), keys
        ),
        usage_measures(
            _filter_parts_as_of(usage, dates), _latest_day_as_of(usage, dates), keys
        ),
        keys,
    )


def nullify_non_finite_profile_values(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in double-typed profile columns."""
    double_cols = [
        name
        for name, data_type in df.dtypes
        if name in PROFILE_COLUMN_NAMES and data_type == "double"
    ]
    return df.withColumns({name: finite(name) for name in double_cols})


def join_measures(
    df: DataFrame, measures: DataFrame, keys: Sequence[str] = ("msno",)
) -> DataFrame:
    """Left join measures onto a DataFrame with subscriber IDs, filling defaults where there is no activity."""
    joined = skew_join(nullify_non_finite_profile_values(df), measures, keys, "left")
    return joined.fillna(NO_ACTIVITY_DEFAULTS).select(*df.columns, *MEASURES)


def join_labels_to_profiles(labels: DataFrame, members: DataFrame) -> DataFrame:
    """Left join labels to member profiles. Duplicate join keys fan out to one row per matching pair."""
    labels = labels.withColumn(
        LABEL, F.coalesce(truncate_to_long(finite(LABEL)), F.lit(UNKNOWN_VALUE))
    )
    return fan_out_join(labels, members, "msno")


def master_table(
    labels: DataFrame,
    members: DataFrame,
    measures: DataFrame,
    keys: Sequence[str] = ("msno",),
) -> DataFrame:
    """Join labels, member profiles and measures into the master table."""
    return join_measures(join_labels_to_profiles(labels, members), measures, keys)


def unlabelled_members(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return profiles with a non-null subscriber ID that is absent from the label table."""
    valid_members = members.filter(F.col("msno").isNotNull())
    return skew_join(
        valid_members, labels.select("msno").distinct(), ["msno"], "left_anti"
    )


def _filter_parts_as_of(partials: DataFrame, dates: Sequence[date]) -> DataFrame:
    loaded = partials.filter(
        F.col("loaded_on").isNull() | (F.col("loaded_on") <= max(dates))
    )
    exploded = loaded.withColumn("as_of", F.explode(F.lit(sorted(set(dates)))))
    return exploded.filter(F.greatest("loaded_on", "day") <= F.col("as_of"))


def _latest_day_as_of(partials: DataFrame, dates: Sequence[date]) -> Column:
    distinct_dates = partials.select("loaded_on", "day").distinct()
    latest_days = (
        _filter_parts_as_of(distinct_dates, dates)
        .groupBy("as_of")
        .agg(F.max("day").alias("day"))
    )
    latest_day_map = latest_days.agg(
        F.map_from_entries(F.collect_list(F.struct("as_of", "day")))
    )
    return F.try_element_at(latest_day_map.scalar(), F.col("as_of"))
