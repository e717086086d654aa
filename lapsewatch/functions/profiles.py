"""Clean self-reported subscriber profile fields."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid age range (inclusive), and the fallback used when no subscriber has a valid age.
MIN_AGE = 10.0
MAX_AGE = 90.0
DEFAULT_AGE = 28.0

# Age groups and their upper bounds. Bounds are exclusive, so 18 falls in "19-25".
AGE_GROUPS = {"0-18": 18, "19-25": 25, "26-35": 35, "36-50": 50, "51-80": 80}
OTHER_AGE_GROUP = "Unknown"

MISSING_LEVEL = "unknown"


def bucketize(value: Column, upper_bounds: Mapping[str, float], default: str) -> Column:
    """Return the first label whose exclusive upper bound exceeds the value, or ``default`` if there is none."""
    return F.coalesce(
        *(F.when(value < bound, label) for label, bound in upper_bounds.items()),
        F.lit(default)
    )


def is_valid_age(age: Column) -> Column:
    """Check whether an age is in the valid range. Many subscribers enter 0 or their year of birth."""
    return age.between(MIN_AGE, MAX_AGE)


def impute_age(age: Column, median: float) -> Column:
    """Replace null or out-of-range ages with ``median``."""
    return F.when(is_valid_age(age), age).otherwise(median)


def age_group(age: Column) -> Column:
    """Map an imputed age to its age group."""
    return bucketize(age, AGE_GROUPS, OTHER_AGE_GROUP)


def category_level(name: str) -> Column:
    """Cast a categorical column to string and fill nulls with ``MISSING_LEVEL``.

    Gender is free text and is lowercased. Codes are left unchanged: "07" and "7" are different cities.
    """
    level = F.coalesce(F.col(name).cast("string"), F.lit(MISSING_LEVEL))
    return F.lower(level) if name == "gender" else level
