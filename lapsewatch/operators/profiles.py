"""Profile update merging and ordinal encoding of categorical profile columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.operators.joins import skew_join, union_by_name
from lapsewatch.operators.master import (
    PROFILE_COLUMN_NAMES,
    nullify_non_finite_profile_values,
)
from lapsewatch.operators.ordering import running_totals


def winning_updates(updates: DataFrame) -> DataFrame:
    """Return each subscriber's latest update by ``changed_at``, breaking ties by highest ``update_id``.

    Deletes are retained as tombstones so that an older, late-arriving update cannot restore a profile.
    """
    latest_update = F.max(
        F.struct("changed_at", "update_id", "is_deleted", *PROFILE_COLUMN_NAMES)
    ).alias("winner")
    return (
        updates.filter(F.col("msno").isNotNull())
        .groupBy("msno")
        .agg(latest_update)
        .select("msno", "winner.*")
    )


def apply_updates(members: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Apply upserts and deletes to member profiles. Unchanged profiles have a null ``update_id``."""
    unchanged = skew_join(members, latest_updates.select("msno"), ["msno"], "left_anti")
    upserts = latest_updates.filter(~F.col("is_deleted")).select(
        "msno", *PROFILE_COLUMN_NAMES, "update_id"
    )
    return nullify_non_finite_profile_values(union_by_name([unchanged, upserts]))


def category_dictionary(
    training: DataFrame, scoring: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Index each feature's training levels from 0 in code point order; unseen levels share the next code."""
    tagged = union_by_name(
        df.select(*features, F.lit(in_training).alias("in_training"))
        for df, in_training in ((training, True), (scoring, False))
    )
    levels = (
        tagged.unpivot("in_training", None, "feature", "level")
        .groupBy("feature", "level")
        .agg(
            F.count_if("in_training").alias("training_rows"),
            F.count_if(~F.col("in_training")).alias("scoring_rows"),
        )
        .withColumn("known", (F.col("training_rows") > 0).cast("int"))
    )
    code = F.when(F.col("known") == 1, F.col("known_through") - 1).otherwise(
        F.col("known_total")
    )
    return running_totals(levels, ["feature"], ["level"], ["known"]).select(
        "feature",
        "level",
        code.cast("int").alias("code"),
        "training_rows",
        "scoring_rows",
    )
