"""Streaming payment deduplication and subscription state tracking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapsewatch.functions.cleaning import finite
from lapsewatch.operators.memberships import dated_payments
from lapsewatch.sources.batches import AppendTable, UpsertTable
from lapsewatch.sources.storage import new_scratch_path
from lapsewatch.sources.tables import declared_schema
from lapsewatch.streaming.deduplication import deduplicate_stream
from lapsewatch.streaming.runtime import FILES_PER_BATCH, start, read_table_stream


def start_payment_deduplication(
    payments: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append each payment to ``folder/unique_payments`` exactly once, regardless of late or duplicate delivery."""
    finite_columns = {
        name: finite(name)
        for name, data_type in payments.dtypes
        if data_type == "double"
    }
    table = AppendTable(payments.sparkSession, f"{folder}/unique_payments")
    return start(
        deduplicate_stream(payments.withColumns(finite_columns).drop("loaded_on")),
        folder,
        table.append,
        trigger_interval,
    )


def read_unique_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Read the deduplicated payments written by the stream."""
    return (
        AppendTable(spark, f"{folder}/unique_payments")
        .read(declared_schema("payments"))
        .drop("loaded_on")
    )


def stream_unique_payments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Deduplicate the payment stream so that spend is not double-counted."""
    folder = output_dir or new_scratch_path(spark, "unique-payments")
    start_payment_deduplication(
        read_table_stream(spark, data_dir, "payments", files_per_batch), folder
    ).awaitTermination()
    return read_unique_payments(spark, folder)


def compute_subscription_state(payments: DataFrame) -> DataFrame:
    """Return each subscriber's plan, expiry and status from their latest payment, for batch or streaming input.

    The latest payment is selected with a max over a struct, so the result is independent of arrival order.
    """
    flags = (finite(name).alias(name) for name in ("is_cancel", "is_auto_renew"))
    latest = F.max(F.struct("day", "expiry", *flags, "plan_days"))
    status = F.when(latest["is_cancel"] == 1, "cancelled").when(
        latest["is_auto_renew"] == 1, "auto_renew"
    )
    return (
        dated_payments(payments)
        .groupBy("msno")
        .agg(
            latest["day"].alias("last_transaction_date"),
            latest["expiry"].alias("expire_date"),
            latest["plan_days"].alias("plan_days"),
            status.otherwise("manual").alias("status"),
            F.count("*").alias("rows_seen"),
        )
    )


def start_subscription_state(
    payments: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert each batch's changed subscribers into the ``subscriptions`` table."""
    table = _subscription_table(payments.sparkSession, folder)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(batch_df, batch_id):
            # Spark commits aggregation state while computing the batch, so a replayed batch must still be evaluated.
            batch_df.write.format("noop").mode("overwrite").save()

    return start(
        compute_subscription_state(payments), folder, upsert_batch, trigger_interval
    )


def read_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current state of every subscription."""
    return _subscription_table(spark, folder).read()


def stream_subscription_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track each subscriber's current plan, expiry and cancellation from payments that arrive out of order."""
    folder = output_dir or new_scratch_path(spark, "subscriptions")
    start_subscription_state(
        read_table_stream(spark, data_dir, "payments", files_per_batch), folder
    ).awaitTermination()
    return read_subscriptions(spark, folder)


def _subscription_table(spark: SparkSession, folder: str) -> UpsertTable:
    state_schema = "last_transaction_date date, expire_date date, plan_days double, status string, rows_seen long"
    return UpsertTable(
        spark, f"{folder}/subscriptions", f"msno string, {state_schema}", ["msno"]
    )
