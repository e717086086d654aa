"""Jobs that incrementally update stored tables as deliveries arrive. Applying a delivery is idempotent."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.cleaning import finite, parse_yyyymmdd, total
from lapsewatch.functions.dates import month_start
from lapsewatch.operators import master, rollups
from lapsewatch.operators.listening import deduplicate_daily_logs
from lapsewatch.operators.profiles import apply_updates, winning_updates
from lapsewatch.sources.batches import VersionedTables, TableTransaction
from lapsewatch.sources.storage import exists, new_scratch_path
from lapsewatch.sources.tables import (
    FEEDS,
    declared_schema,
    read_table,
    read_tables,
    create_small_dataframe,
    table_path,
    write_table,
)

BATCH_STARTS = (date(2024, 3, 1), date(2024, 4, 1))


def subscriber_days(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the logs and write them at their intended grain of one row per subscriber and day."""
    path = table_path(output_dir or new_scratch_path(spark, "logs"), "subscriber_days")
    return write_table(
        deduplicate_daily_logs(read_table(spark, data_dir, "user_logs")), path
    )


def load_log_batch(logs: DataFrame, batch_id: str, store_dir: str) -> None:
    """Load one batch of log rows into the table partitioned by ``log_date``.

    Each date is subpartitioned by batch, so late-arriving rows are added without rewriting existing data, and
    reloading a batch overwrites only its own partitions. Rows without a valid date are quarantined.
    """
    batch_logs = logs.withColumns(
        {"log_date": parse_yyyymmdd("date"), "batch": F.lit(batch_id)}
    )
    has_valid_date = F.col("log_date").isNotNull()
    for table_name, df, partition_columns in (
        ("logs_by_day", batch_logs.filter(has_valid_date), ["log_date", "batch"]),
        (
            "undated_logs",
            batch_logs.filter(~has_valid_date).drop("log_date"),
            ["batch"],
        ),
    ):
        writer = df.hint("rebalance", *partition_columns).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(
            table_path(store_dir, table_name),
            "overwrite",
            partition_columns,
            compression="zstd",
        )


def read_logs_by_day(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the table written by :func:`load_log_batch`. Filtering on ``log_date`` prunes partitions."""
    path = table_path(store_dir, "logs_by_day")
    schema = f"{declared_schema('user_logs')}, log_date date, batch string"
    return (
        spark.read.schema(schema).parquet(path)
        if exists(spark, path)
        else create_small_dataframe(spark, [], schema)
    )


def load_logs_by_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the logs into a table partitioned by ``log_date``, one batch per load month, and summarize each day."""
    output_dir = output_dir or new_scratch_path(spark, "logs")
    logs = read_table(spark, data_dir, "user_logs")
    months = (
        logs.select(month_start("loaded_on"), F.last_day("loaded_on"))
        .distinct()
        .collect()
    )
    if (None, None) in months:
        months.remove((None, None))
        load_log_batch(logs.filter(F.col("loaded_on").isNull()), "unknown", output_dir)
    for first_day, last_day in sorted(months):
        load_log_batch(
            logs.filter(F.col("loaded_on").between(first_day, last_day)),
            f"{first_day:%Y-%m}",
            output_dir,
        )

    delay_days = F.datediff("loaded_on", "log_date")
    grouped_by_date = read_logs_by_day(spark, output_dir).groupBy("log_date")
    daily_stats = grouped_by_date.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("msno").alias("subscribers"),
        total(finite("total_secs")).alias("total_secs"),
        F.count_if(delay_days > 1).alias("late_rows"),
        F.max(delay_days).alias("max_delay_days"),
    )
    # Count batches separately: a second distinct count in the same aggregation would duplicate every input row,
    # whereas on its own it needs only the partition columns.
    return daily_stats.join(
        grouped_by_date.agg(F.count_distinct("batch").cast("int").alias("batches")),
        "log_date",
    )


def refresh_master(
    store: VersionedTables,
    batch_id: str,
    labels: DataFrame,
    members: DataFrame,
    payments: DataFrame,
    logs: DataFrame,
) -> bool:
    """Merge one batch of new payments and logs into the stored partial aggregates and rebuild ``master`` from them.

    The aggregates hold at most 19 rows per subscriber regardless of history length. All master rows are rewritten,
    because a new latest date changes every subscriber's recency and trend. Return whether the batch was new.
    """
    return store.apply(
        batch_id,
        lambda transaction: _update_master(
            transaction, labels, members, [payments, logs]
        ),
    )


def refresh_master_by_load_date(
    store: VersionedTables,
    labels: DataFrame,
    members: DataFrame,
    payments: DataFrame,
    logs: DataFrame,
    cutoff_date: date = date.max,
) -> bool:
    """Incrementally refresh ``master`` with the payments and logs loaded before ``cutoff_date``.

    The store tracks a load date watermark for each append-only table and reads only from that date, so ranges
    neither overlap nor leave gaps. The latest load date may be incomplete: its rows count in the master table, but
    are merged into the stored aggregates only once a later date arrives. Rows with a null load date also count, but
    are never merged. Rows must not be added to a load date once the watermark has passed it.
    Return False without making changes if either watermark is at or after ``cutoff_date``.
    """
    watermarks = (
        store.read("open_from").first() if store.revisions() else (date.min, date.min)
    )
    if cutoff_date <= max(watermarks):
        return False
    loaded_on = F.col("loaded_on")
    finalized = []
    provisional = []
    new_watermarks = []
    for table, watermark in zip((payments, logs), watermarks):
        pending = table.filter(
            loaded_on.isNull()
            | ((loaded_on >= str(watermark)) & (loaded_on < str(cutoff_date)))
        )
        new_watermarks.append(pending.agg(F.max(loaded_on)).first()[0] or watermark)
        finalized.append(pending.filter(loaded_on < str(new_watermarks[-1])))
        provisional.append(
            pending.filter(loaded_on.isNull() | (loaded_on == str(new_watermarks[-1])))
        )

    def update_tables(transaction: TableTransaction) -> None:
        _update_master(transaction, labels, members, finalized, provisional)
        transaction.write(
            "open_from",
            create_small_dataframe(
                store.spark, [new_watermarks], "payments date, user_logs date"
            ),
        )

    return store.apply(f"arrivals-{store.revisions()}", update_tables)


def refresh_master_incrementally(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_starts: Sequence[date] = BATCH_STARTS,
) -> DataFrame:
    """Build the master table incrementally, in batches split by load date, without rereading raw history.

    Rerunning with the same output directory adds newly arrived rows, even with different batch boundaries.
    """
    store = VersionedTables(spark, output_dir or new_scratch_path(spark, "master"))
    tables = read_tables(spark, data_dir, *FEEDS)
    for cutoff_date in [*sorted(batch_starts), date.max]:
        refresh_master_by_load_date(store, *tables, cutoff_date)
    return store.read("master")


def merge_profile_updates(
    store: VersionedTables, batch_id: str, members: DataFrame, updates: DataFrame
) -> bool:
    """Merge a batch of changes newer than the ``members`` snapshot into ``profiles``, regardless of arrival order."""

    def update_tables(transaction: TableTransaction) -> None:
        latest_updates = transaction.merge("latest_updates", updates, winning_updates)
        transaction.write("profiles", apply_updates(members, latest_updates))

    return store.apply(batch_id, update_tables)


def upsert_member_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply profile upserts and deletes to the members table that features are built from."""
    store = VersionedTables(spark, output_dir or new_scratch_path(spark, "profiles"))
    batch_id = f"merge-{store.revisions()}"
    merge_profile_updates(
        store, batch_id, *read_tables(spark, data_dir, "members", "member_updates")
    )
    return store.read("profiles")


def _update_master(
    transaction: TableTransaction,
    labels: DataFrame,
    members: DataFrame,
    finalized: Sequence[DataFrame],
    provisional: Sequence[DataFrame] | None = None,
) -> None:
    """Merge the ``finalized`` payments and logs into the stored partial aggregates and rebuild ``master``.

    The ``provisional`` rows count in the master table but are not merged into the stored aggregates.
    """
    payment_partials = transaction.merge(
        "payment_parts",
        rollups.to_payment_partials(finalized[0]),
        rollups.merge_payment_parts,
    )
    usage_partials = transaction.merge(
        "usage_parts", rollups.usage_parts(finalized[1]), rollups.merge_usage_parts
    )
    if provisional:
        payment_partials = payment_partials.unionByName(
            rollups.to_payment_partials(provisional[0])
        )
        usage_partials = usage_partials.unionByName(rollups.usage_parts(provisional[1]))
    measures = master.combine_measures(
        rollups.aggregate_payment_measures(payment_partials),
        rollups.usage_measures(usage_partials),
    )
    transaction.write("master", master.master_table(labels, members, measures))
