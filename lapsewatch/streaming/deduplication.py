"""Streaming deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears, however late its duplicates arrive.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregation combines them before
    the shuffle. ``current_timestamp`` is constant within a batch, so a row is new if its min and max timestamps match.
    """
    grouped = stream.withColumn("_batch_time", F.current_timestamp()).groupBy(
        *stream.columns
    )
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return grouped.agg(is_new.alias("_is_new")).filter("_is_new").drop("_is_new")
