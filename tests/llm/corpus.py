"""Small synthetic test corpora and assertion helpers."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm.queries import SQL_FOLDER
from lapsewatch.sources.tables import create_small_dataframe
from lapsewatch.statements import load_statement
from tests.support import assert_same_rows

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two WORDS",
    "12 34 !!",
    "İß ÉÀ x y 😀 𝒳z",
    "nul\x00byte \x1c\x85 z",
]

# Names that collide with the operators' temporary columns, plus some that need quoting.
CLASHING_COLUMNS = [
    "_work",
    "_WORK_",
    "_found",
    "_salt",
    "_hash",
    "row",
    "key",
    "count",
    "words",
    "digest",
    "a.b",
    "c d",
]


def random_text(seed: int, word_count: int, alphabet: str = "aeioustnrlhdmck") -> str:
    """Generate ``word_count`` random space-separated words from ``alphabet``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(word_count)
    )


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with the named corpus table's schema, padding missing trailing columns with nulls."""
    column_count = SCHEMAS[name].count(",") + 1
    return create_small_dataframe(
        spark,
        [[*row, *[None] * (column_count - len(row))] for row in rows],
        SCHEMAS[name],
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with IDs starting at 0."""
    return table(spark, "documents", enumerate(texts))


def write_corpus(
    spark: SparkSession, folder: Path, **tables: Iterable[Sequence]
) -> str:
    """Write the given tables to ``folder`` as Parquet and return its path."""
    for name, rows in tables.items():
        table(spark, name, rows).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def with_clashing_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns with collision-prone names, each containing its own name as a literal."""
    return df.select(
        "*", *(F.lit(name).alias(name) for name in (*CLASHING_COLUMNS, *output_columns))
    )


def assert_columns_preserved(df: DataFrame, *output_columns: str) -> None:
    """Assert that ``df`` is non-empty and the columns added by ``with_clashing_columns`` are unchanged."""
    rows = df.collect()
    assert rows and all(
        row[name] == name
        for row in rows
        for name in (*CLASHING_COLUMNS, *output_columns)
    )


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert that the physical plan contains no Python UDFs."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))


def assert_matches_statement(
    df: DataFrame, name: str, data_dir: str, sql_dir: Path = SQL_FOLDER
) -> None:
    """Assert that ``df`` matches the named SQL statement's DuckDB result, comparing only the statement's columns."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem in SCHEMAS:
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
    expected = connection.sql(load_statement(name, [sql_dir]))
    assert_same_rows(df.select(expected.columns), expected.fetchall())
