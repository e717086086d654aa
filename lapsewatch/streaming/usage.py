"""Incremental per-subscriber usage features from the listening-log stream."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapsewatch.functions.dates import trend_cutoff
from lapsewatch.operators.master import USAGE_MEASURES
from lapsewatch.operators.rollups import merge_usage_parts, usage_measures, usage_parts
from lapsewatch.sources.storage import new_scratch_path
from lapsewatch.streaming.runtime import FILES_PER_BATCH, read_table_stream
from lapsewatch.streaming.summaries import MaterializedView

_COLUMNS = ", ".join(
    f"{name} {'double' if 'secs' in name else 'long'}" for name in USAGE_MEASURES
)


def _crosses_trend_cutoff(was: Column, latest: Column) -> Column:
    return (F.col("day") >= trend_cutoff(was)) & (F.col("day") < trend_cutoff(latest))


_FEATURES_VIEW = MaterializedView(
    "usage_features",
    _COLUMNS,
    "day",
    merge_usage_parts,
    usage_measures,
    _crosses_trend_cutoff,
)


def start_usage_features(
    logs: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain the ``usage_features`` table as the usage rollup of all rows processed so far.

    The trend cutoff is global to the stream and also affects subscribers with no new events, so keyed state
    is not sufficient.
    """
    return _FEATURES_VIEW.start(usage_parts(logs), folder, trigger_interval)


def read_usage_features(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored usage features for every subscriber."""
    return _FEATURES_VIEW.read(spark, folder).drop("latest_day")


def stream_usage_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the logs and incrementally update each subscriber's usage and trend features."""
    folder = output_dir or new_scratch_path(spark, "usage-features")
    start_usage_features(
        read_table_stream(spark, data_dir, "user_logs", files_per_batch), folder
    ).awaitTermination()
    return read_usage_features(spark, folder)
