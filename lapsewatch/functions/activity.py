"""Row-level expressions for payments and listening logs."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapsewatch.functions.cleaning import finite

# Play counts by completion bucket: up to 25%, 50%, 75% and 98.5% of the song, and above 98.5%.
PLAY_COUNT_COLUMNS = ("num_25", "num_50", "num_75", "num_985", "num_100")
LOG_NUMERIC_COLUMNS = (*PLAY_COUNT_COLUMNS, "num_unq", "total_secs")


def promo_flag(amount_paid: Column) -> Column:
    """Return 1 if the amount paid is exactly zero, else 0. A null amount does not count as a promotion."""
    return F.when(amount_paid == 0, 1).otherwise(0).cast("long")


def daily_play_total() -> Column:
    """Sum the five play count buckets of a log row. Return null if any bucket is null or non-finite."""
    return reduce(add, map(finite, PLAY_COUNT_COLUMNS))
