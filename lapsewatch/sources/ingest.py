"""Ingest delivered CSV feeds into typed Parquet tables."""

import logging
from collections.abc import Callable, Collection, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.functions.csv_fields import TEXT_COLUMNS
from lapsewatch.session import map_concurrently
from lapsewatch.sources.delivery import FeedFiles
from lapsewatch.sources.records import FeedRecords
from lapsewatch.sources.tables import (
    FEEDS,
    SCHEMAS,
    required_columns,
    table_path,
    write_table,
)

log = logging.getLogger(__name__)

# Looks up a feed's files by feed name. Returns None if the feed was not delivered.
Delivery = Callable[[str], FeedFiles | None]


class RejectedLinesError(ValueError):
    """Raised when ingest finds invalid lines in strict mode."""


@dataclass(frozen=True)
class ConvertedFeed:
    """A feed's output table and quarantined lines."""

    table: DataFrame
    quarantine: DataFrame


def ingest(
    spark: SparkSession,
    delivery: Delivery,
    store_dir: str,
    feeds: Sequence[str] = FEEDS,
    strict: bool = False,
    text_columns: Collection[str] = TEXT_COLUMNS,
    infer_extra_columns: bool = False,
) -> dict[str, ConvertedFeed]:
    """Overwrite the table of every delivered feed in ``store_dir`` and return the results by feed name.

    A feed without files logs a warning and keeps its existing table. Invalid lines are written to
    ``store_dir/quarantine``. With ``strict``, any invalid line fails the run before any feed table is overwritten. With
    ``infer_extra_columns``, a column outside the feed's declared schema stays a string unless it is entirely numeric.
    """

    def validate_feed(feed: str) -> tuple[FeedRecords, DataFrame] | None:
        files = delivery(feed)
        if files is None:
            log.warning("Feed %s has no files; its table stays as it was.", feed)
            return None
        if missing := sorted(set(required_columns(feed)) - set(files.columns)):
            log.warning(
                "No file of feed %s has the columns %s; features will treat them as null.",
                feed,
                missing,
            )
        records = FeedRecords(files, text_columns)
        if infer_extra_columns and (
            extra_columns := set(files.columns) - set(SCHEMAS[feed])
        ):
            inferred_text = {
                row.column_name
                for row in records.inferred_types().collect()
                if row.data_type == "string"
            }
            records = FeedRecords(
                files, [*text_columns, *sorted(extra_columns & inferred_text)]
            )
        records = stack.enter_context(records.classified())
        path = table_path(f"{store_dir}/quarantine", feed)
        quarantine = write_table(records.rejected(), path)
        if strict and (rejected_count := quarantine.count()):
            raise RejectedLinesError(
                f"Feed {feed} has {rejected_count} unreadable lines, listed in {path}."
            )
        return records, quarantine

    def convert_feed(feed: str) -> ConvertedFeed:
        records, quarantine = validated[feed]
        table = write_table(records.accepted(), table_path(store_dir, feed))
        log.info("Converted feed %s.", feed)
        return ConvertedFeed(table, quarantine)

    with ExitStack() as stack:
        validated = dict(zip(feeds, map_concurrently(spark, validate_feed, feeds)))
        delivered_feeds = [feed for feed in feeds if validated[feed]]
        return dict(
            zip(delivered_feeds, map_concurrently(spark, convert_feed, delivered_feeds))
        )
