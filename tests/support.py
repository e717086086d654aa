"""Shared test helpers for building tables, running SQL over them and comparing rows."""

import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lapsewatch.sources.tables import SCHEMAS, declared_schema, create_small_dataframe

TABLES = {
    **SCHEMAS,
    "csv_lines": {"file_name": "string", "line_no": "bigint", "line": "string"},
}

ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Force large-data execution plans on small inputs: many range partitions, and shuffle joins instead of broadcast joins.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def write_rows(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write rows of an input table to a single Parquet file. Missing columns default to null."""
    schema = pa.schema(
        [(name, ARROW_TYPES[data_type]) for name, data_type in TABLES[table].items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to a directory and return its path. Omitted tables are written empty."""
    for table in TABLES:
        write_rows(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def write_files(base_dir: Path, files: Mapping[str, Sequence[str]]) -> str:
    """Write text files from a mapping of relative path to lines, and return the base directory."""
    for name, lines in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(base_dir)


def create_input_dataframe(
    spark: SparkSession, table: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with an input table's schema. Missing columns default to null."""
    return create_small_dataframe(
        spark,
        [[row.get(name) for name in SCHEMAS[table]] for row in rows],
        declared_schema(table),
    )


def rows_to_dicts(columns: str, *rows: Sequence) -> list[dict]:
    """Convert tuples to dicts keyed by the space-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def files_to_line_rows(files: Mapping[str, Sequence[str]]) -> list[dict]:
    """Convert file contents to `csv_lines` rows, one per line."""
    return [
        {"file_name": name, "line_no": line_no, "line": line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run DuckDB SQL over a directory of input tables and return the column names and rows."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
    relation = connection.sql(sql)
    return list(relation.columns), relation.fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match within floating-point tolerance, ignoring order. Duplicate counts must also match."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns and rows as the result of a DuckDB query."""
    columns, rows = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_same_rows(df, rows)


def pairwise_auc(pairs: Iterable[tuple[float, float]]) -> float | None:
    """Compute the AUC of (score, label) pairs by comparing every positive with every negative."""
    pairs = list(pairs)
    positives, negatives = (
        [score for score, label in pairs if label == target_label]
        for target_label in (1, 0)
    )
    if not positives or not negatives:
        return None
    return (
        sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
        / len(positives)
        / len(negatives)
    )


@contextmanager
def sql_settings(spark: SparkSession, settings: Mapping[str, str]):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _sort_key(row: tuple) -> tuple:
    """Order by non-numeric values, then rounded numbers, then exact ones, so float error does not reorder rows."""
    numbers = [value for value in row if type(value) in (int, float)]
    non_numeric = ["" if type(value) in (int, float) else repr(value) for value in row]
    return non_numeric, [float(f"{round(value, 7):.9g}") for value in numbers], numbers


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, (int, float)):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
