"""Data quality checks that validate the input tables against feature engineering assumptions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.cleaning import finite, parse_yyyymmdd, total
from lapsewatch.functions.profiles import is_valid_age
from lapsewatch.operators.joins import union_by_name
from lapsewatch.operators.master import has_label
from lapsewatch.sources.tables import FEEDS

SECONDS_PER_DAY = 86_400


def count_rule_failures(
    labels: DataFrame, members: DataFrame, payments: DataFrame, logs: DataFrame
) -> DataFrame:
    """Count checked and failed rows per table and rule, scanning each table once."""
    key = F.col("msno")
    return union_by_name(
        [
            _count_violations(
                "train", labels, {"bad_label": has_label()}, ("repeated_key", [key])
            ),
            _count_violations(
                "members",
                members,
                {
                    "bad_date": parse_yyyymmdd("registration_init_time").isNotNull(),
                    "bad_age": is_valid_age(F.col("bd")),
                },
                ("repeated_key", [key]),
            ),
            _count_violations(
                "payments",
                payments,
                {
                    "bad_date": parse_yyyymmdd("transaction_date").isNotNull(),
                    "bad_amount": finite("actual_amount_paid") >= 0,
                },
            ),
            _count_violations(
                "user_logs",
                logs,
                {
                    "bad_date": parse_yyyymmdd("date").isNotNull(),
                    "bad_seconds": F.col("total_secs").between(0, SECONDS_PER_DAY),
                },
                ("repeated_day", [key, parse_yyyymmdd("date")]),
            ),
        ]
    )


def summarize_key_coverage(
    labels: DataFrame, members: DataFrame, payments: DataFrame, logs: DataFrame
) -> DataFrame:
    """Count subscribers and their expected master table rows, grouped by which tables contain their key."""
    tables = zip(FEEDS, (labels, members, payments, logs))
    occurrences = union_by_name(
        table.select("msno", F.lit(1).alias(name)) for name, table in tables
    )
    key_counts = (
        occurrences.dropna(subset="msno")
        .groupBy("msno")
        .agg(*(F.count(name).alias(name) for name in FEEDS))
    )
    return key_counts.groupBy(
        *((F.col(name) > 0).alias(f"in_{name}") for name in FEEDS)
    ).agg(
        F.count("*").alias("subscribers"),
        F.sum("payments").alias("payment_rows"),
        F.sum("user_logs").alias("log_rows"),
        F.sum(F.col("train") * F.greatest("members", F.lit(1))).alias("master_rows"),
    )


def _count_violations(
    table_name: str,
    df: DataFrame,
    rules: Mapping[str, Column],
    unique_key: tuple[str, list[Column]] | None = None,
) -> DataFrame:
    """Count rows where each rule is false or null, and rows with a duplicate ``unique_key`` (rule name, columns)."""
    conditions = {"missing_key": F.col("msno") != "", **rules}
    failures = [
        (F.count("*") - F.count_if(condition)).alias(rule)
        for rule, condition in conditions.items()
    ]
    row_count = F.count("*").alias("checked_rows")
    if unique_key is None:
        counts = df.agg(row_count, *failures)
    else:
        uniqueness_rule, keys = unique_key
        aliases = [f"key_{i}" for i in range(len(keys))]
        is_duplicate = F.expr(
            " AND ".join(
                ["checked_rows > 1", *(f"{key} IS NOT NULL" for key in aliases)]
            )
        )
        per_key = df.groupBy(
            *(key.alias(alias) for key, alias in zip(keys, aliases))
        ).agg(row_count, *failures)
        counts = per_key.agg(
            *(total(column).alias(column) for column in ("checked_rows", *conditions)),
            total(F.when(is_duplicate, F.col("checked_rows"))).alias(uniqueness_rule),
        )
    by_rule = counts.unpivot("checked_rows", None, "rule", "failed_rows")
    return by_rule.select(
        F.lit(table_name).alias("table_name"), "rule", "checked_rows", "failed_rows"
    )
