"""Jobs that process a raw CSV delivery, read from the line table ``csv_lines``."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.cleaning import quote_identifier, total
from lapsewatch.operators.joins import union_by_name
from lapsewatch.session import map_concurrently
from lapsewatch.sources.delivery import (
    MAX_COLUMNS,
    feed_from_line_table,
    read_line_table,
)
from lapsewatch.sources.ingest import ConvertedFeed, Delivery, ingest
from lapsewatch.sources.records import QUARANTINE_SCHEMA, FeedRecords
from lapsewatch.sources.storage import exists, new_scratch_path
from lapsewatch.sources.tables import (
    FEEDS,
    declared_schema,
    read_table,
    create_small_dataframe,
    table_path,
    write_table,
)


def delivery_from_line_table(
    line_table: DataFrame, max_columns: int = MAX_COLUMNS
) -> Delivery:
    """Return a ``Delivery`` that reads its feeds from a line table."""
    return partial(feed_from_line_table, line_table, max_columns=max_columns)


def ingest_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Convert the delivery into four typed Parquet tables and profile every written column.

    ``checksum`` is the sum of a column's numeric values or string lengths, for reconciliation with the source.
    """
    output_dir = output_dir or new_scratch_path(spark, "ingest")
    converted = ingest(
        spark, _read_delivery(spark, data_dir), output_dir, strict=strict
    )
    schema = (
        "feed string, column_name string, data_type string, row_count bigint, rejected_lines bigint, "
        "null_count bigint, checksum double"
    )
    return union_by_name(
        [
            create_small_dataframe(spark, [], schema),
            *(_profile_feed(*item) for item in converted.items()),
        ]
    )


def ingest_member_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest only the members feed and return the stored rows. Codes stay strings; numbers are cast to double."""
    output_dir = output_dir or new_scratch_path(spark, "ingest")
    ingest(spark, _read_delivery(spark, data_dir), output_dir, feeds=["members"])
    return _read_stored_feed(spark, output_dir, "members")


def refresh_store(spark: SparkSession, delivery: Delivery, store_dir: str) -> DataFrame:
    """Ingest into an existing store, and report whether each feed was overwritten and how its row count changed."""

    def count_rows_per_feed() -> list[int]:
        return map_concurrently(
            spark, lambda feed: _read_stored_feed(spark, store_dir, feed).count(), FEEDS
        )

    counts_before = count_rows_per_feed()
    converted = ingest(spark, delivery, store_dir)
    statuses = ["converted" if feed in converted else "skipped" for feed in FEEDS]
    rows = zip(FEEDS, statuses, counts_before, count_rows_per_feed())
    return create_small_dataframe(
        spark, rows, "feed string, status string, rows_before bigint, rows_after bigint"
    )


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type from all its values. Identifiers and codes are always strings."""
    schema = "feed string, column_name string, files bigint, filled bigint, non_numeric bigint, data_type string"
    return _union_feed_reports(
        spark,
        data_dir,
        schema,
        lambda feed, records: records.inferred_types().withColumn("feed", F.lit(feed)),
    )


def quarantine_csv_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return every CSV line that cannot be ingested, with its location and rejection reason."""
    rejected = _union_feed_reports(
        spark, data_dir, QUARANTINE_SCHEMA, lambda feed, records: records.rejected()
    )
    return write_table(
        rejected,
        table_path(output_dir or new_scratch_path(spark, "ingest"), "quarantine"),
    )


def _read_delivery(spark: SparkSession, data_dir: str) -> Delivery:
    return delivery_from_line_table(
        read_line_table(spark, table_path(data_dir, "csv_lines"))
    )


def _read_stored_feed(spark: SparkSession, store_dir: str, feed: str) -> DataFrame:
    if exists(spark, table_path(store_dir, feed)):
        return read_table(spark, store_dir, feed)
    return create_small_dataframe(spark, [], declared_schema(feed))


def _union_feed_reports(
    spark: SparkSession,
    data_dir: str,
    schema: str,
    build_report: Callable[[str, FeedRecords], DataFrame],
) -> DataFrame:
    feed_files = zip(
        FEEDS, map_concurrently(spark, _read_delivery(spark, data_dir), FEEDS)
    )
    reports = [
        build_report(feed, FeedRecords(files)) for feed, files in feed_files if files
    ]
    return union_by_name([create_small_dataframe(spark, [], schema), *reports])


def _profile_feed(feed: str, converted: ConvertedFeed) -> DataFrame:
    column_stats = []
    for name, data_type in converted.table.dtypes:
        value = F.col(quote_identifier(name))
        column_stats.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(data_type).alias("data_type"),
                F.count_if(value.isNull()).alias("null_count"),
                total(F.length(value) if data_type == "string" else value)
                .cast("double")
                .alias("checksum"),
            )
        )
    summary = converted.table.agg(
        F.count("*").alias("row_count"), F.array(*column_stats).alias("columns")
    )
    return summary.select("row_count", F.inline("columns")).select(
        F.lit(feed).alias("feed"),
        "*",
        converted.quarantine.agg(F.count("*")).scalar().alias("rejected_lines"),
    )
