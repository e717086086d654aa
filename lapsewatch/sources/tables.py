"""Input table schemas and helpers to read, validate and write Parquet tables."""

import re
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapsewatch.sources.storage import exists, is_file

PROFILE_COLUMNS = {
    "city": "string",
    "bd": "double",
    "gender": "string",
    "registered_via": "string",
    "registration_init_time": "double",
}

SCHEMAS = {
    "train": {"msno": "string", "is_churn": "double"},
    "members": {"msno": "string", **PROFILE_COLUMNS},
    "payments": {
        "msno": "string",
        "payment_method_id": "string",
        "payment_plan_days": "double",
        "plan_list_price": "double",
        "actual_amount_paid": "double",
        "is_auto_renew": "double",
        "transaction_date": "double",
        "membership_expire_date": "double",
        "is_cancel": "double",
        "loaded_on": "date",
    },
    "user_logs": {
        "msno": "string",
        "date": "double",
        "num_25": "double",
        "num_50": "double",
        "num_75": "double",
        "num_985": "double",
        "num_100": "double",
        "num_unq": "double",
        "total_secs": "double",
        "loaded_on": "date",
    },
    "play_events": {
        "msno": "string",
        "started_at": "timestamp_ntz",
        "song_id": "string",
        "secs_played": "double",
        "loaded_on": "date",
    },
    "member_updates": {
        "update_id": "bigint",
        "msno": "string",
        "changed_at": "timestamp_ntz",
        "is_deleted": "boolean",
        **PROFILE_COLUMNS,
    },
    "past_scores": {
        "msno": "string",
        "run_id": "string",
        "scored_on": "date",
        "score": "double",
    },
    "run_records": {
        "run_id": "string",
        "kind": "string",
        "name": "string",
        "number": "double",
        "text": "string",
        "logged_at": "timestamp_ntz",
    },
}

# The tables that arrive as CSV and that the master table is built from.
FEEDS = ("train", "members", "payments", "user_logs")

# Declared columns that a feed may omit because the master table does not use them.
OPTIONAL_COLUMNS = (
    "loaded_on",
    "plan_list_price",
    "is_auto_renew",
    "membership_expire_date",
)


class MissingTableError(FileNotFoundError):
    """Raised when a table from an upstream step is missing or only partially written."""


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def table_path(directory: str, name: str) -> str:
    """Return the path of a table in ``directory``."""
    return f"{directory}/{name}.parquet"


def declared_schema(name: str) -> str:
    """Return an input table's schema as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in SCHEMAS[name].items()
    )


def required_columns(feed: str) -> dict[str, str]:
    """Return the names and types of the feed's columns that the master table requires."""
    return {
        name: data_type
        for name, data_type in SCHEMAS[feed].items()
        if name not in OPTIONAL_COLUMNS
    }


def read_table(
    spark: SparkSession, directory: str, name: str, extra_columns: bool = False
) -> DataFrame:
    """Read an input table with its declared schema. Missing columns are read as null.

    With ``extra_columns``, undeclared columns are read too. Non-word characters in their names become underscores.
    """
    path = table_path(directory, name)
    if not extra_columns:
        return spark.read.schema(declared_schema(name)).parquet(path)
    extra_fields = [
        field
        for field in spark.read.parquet(path).schema
        if field.name not in SCHEMAS[name]
    ]
    schema = StructType([*StructType.fromDDL(declared_schema(name)), *extra_fields])
    return (
        spark.read.schema(schema)
        .parquet(path)
        .toDF(*(re.sub(r"\W", "_", column) for column in schema.names))
    )


def read_tables(
    spark: SparkSession, directory: str, *names: str, extra_columns: bool = False
) -> list[DataFrame]:
    """Read several input tables from one directory."""
    return [read_table(spark, directory, name, extra_columns) for name in names]


def require_finished(spark: SparkSession, path: str, made_by: str) -> None:
    """Raise MissingTableError unless ``path`` is a single file or a directory with a ``_SUCCESS`` marker."""
    if not (is_file(spark, path) or exists(spark, f"{path}/_SUCCESS")):
        raise MissingTableError(
            f"The table {path} is missing or unfinished. Run the {made_by} step first."
        )


def require_columns(
    df: DataFrame, expected_types: Mapping[str, str], error_prefix: str
) -> None:
    """Validate the schema, raising a SchemaError that lists every missing column and type mismatch."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} is {actual_types.get(name, 'absent')}, expected {data_type}"
        for name, data_type in expected_types.items()
        if actual_types.get(name) != data_type
    ]
    if mismatches:
        raise SchemaError(f"{error_prefix}: {'; '.join(mismatches)}")


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ZSTD Parquet and return a DataFrame that reads it back.

    A partitioned table is rebalanced first, so small partitions are written as a single file and
    large ones are split across tasks.
    """
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    writer = output_df.write.option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    )
    writer.parquet(path, mode="overwrite", compression="zstd")
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return written_df.select(df.columns) if partition_by else written_df


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
