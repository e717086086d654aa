"""Ratio and trend features, each derived from two master table columns."""

from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapsewatch.functions.cleaning import clip

# Added to every denominator to avoid division by zero for subscribers with no activity.
EPSILON = 1e-6
MAX_TREND_RATIO = 10.0


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, adding ``EPSILON`` to the denominator to avoid division by zero."""
    return F.try_divide(numerator, denominator + EPSILON)


def rate(part: Column, everything: Column) -> Column:
    """Return the ratio clipped to [0, 1]."""
    return clip(ratio(part, everything), 0.0, 1.0)


def trend_ratio(recent: Column, earlier: Column) -> Column:
    """Return ``recent / earlier``, or 0 if null. The ratio is capped to keep growth from a zero baseline comparable."""
    return F.least(
        F.coalesce(ratio(recent, earlier), F.lit(0.0)), F.lit(MAX_TREND_RATIO)
    )


def change(recent: Column, earlier: Column) -> Column:
    """Return the signed difference ``recent - earlier``."""
    return recent - earlier


RATIO_FEATURES: dict[str, tuple[Callable[[Column, Column], Column], str, str]] = {
    "avg_payment_value": (ratio, "total_payment", "total_transactions"),
    "cancel_rate": (rate, "total_cancel_count", "total_transactions"),
    "promo_ratio": (rate, "promo_transaction_count", "total_transactions"),
    "avg_secs_played_daily": (ratio, "total_secs_played", "active_days"),
    "avg_unique_songs_daily": (ratio, "total_unique_songs", "active_days"),
    "completion_rate": (rate, "total_songs_100_percent", "total_songs_played"),
    "uniqueness_rate": (rate, "total_unique_songs", "total_songs_played"),
    "secs_trend_ratio": (
        trend_ratio,
        "total_secs_second_half",
        "total_secs_first_half",
    ),
    "activity_trend_abs": (change, "active_days_second_half", "active_days_first_half"),
}


def build_ratio_features(available_columns: Collection[str]) -> dict[str, Column]:
    """Return expressions, keyed by feature name, for features with both inputs in ``available_columns``."""
    return {
        name: formula(F.col(left_col), F.col(right_col))
        for name, (formula, left_col, right_col) in RATIO_FEATURES.items()
        if left_col in available_columns and right_col in available_columns
    }
