"""Parse a feed's CSV lines into typed rows, reject invalid lines and infer column types."""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions import csv_fields
from lapsewatch.functions.cleaning import evaluate_once
from lapsewatch.sources.delivery import FeedFiles
from lapsewatch.sources.tables import create_small_dataframe

QUARANTINE_SCHEMA = (
    "file_name string, line_no bigint, reason string, bad_column string, line string"
)

COMMON_LAYOUTS = 12


@dataclass(frozen=True)
class FeedRecords:
    """A feed's data lines, each parsed using its own file's header.

    Columns in ``text_columns`` stay strings. All others must be numeric and are cast to double.
    """

    files: FeedFiles
    text_columns: Collection[str] = csv_fields.TEXT_COLUMNS

    @contextmanager
    def classified(self) -> Iterator["FeedRecords"]:
        """Yield a cached copy of these records, so each line is read and validated once within the ``with`` block.

        Validated lines are persisted to executor disk. Partitions on a lost executor are recomputed.
        """
        lines = (
            self._checked_lines()
            .select(*self.files.lines.columns, "readable")
            .persist(StorageLevel.DISK_ONLY)
        )
        try:
            yield replace(self, files=replace(self.files, lines=lines))
        finally:
            lines.unpersist()

    def accepted(self, source_column: str | None = None) -> DataFrame:
        """Return one typed row per valid line, with the source file name in ``source_column`` if given."""
        names = [name for name in self.files.columns if name != source_column]
        valid_df = self._checked_lines(places=_field_indices(names)).filter("readable")
        cells = F.struct(
            *(F.get("fields", F.get("places", i)) for i in range(len(names)))
        )
        parsed_df = valid_df.withColumn(
            "fields", csv_fields.split_fields(F.col("line"))
        ).withColumn("cells", evaluate_once(cells))
        columns = [
            self._typed(name, F.col(f"cells.col{i}"))
            for i, name in enumerate(names, start=1)
        ]
        return parsed_df.select(
            *columns,
            *([F.col("file_name").alias(source_column)] if source_column else []),
        )

    def rejected(self) -> DataFrame:
        """Return one row per invalid line, with its file name, line number and first matching rejection reason."""
        invalid_df = self._checked_lines(numeric=self._numeric()).filter(
            ~F.col("readable")
        )
        bad_columns = F.zip_with(
            "numeric",
            "fields",
            lambda name, field: F.when(csv_fields.is_invalid_number(field), name),
        )
        return _with_parsed_fields(invalid_df).select(
            "file_name",
            "line_no",
            F.coalesce("malformed", F.lit("bad_number")).alias("reason"),
            F.when(
                F.col("malformed").isNull(), F.get(F.array_compact(bad_columns), 0)
            ).alias("bad_column"),
            "line",
        )

    def inferred_types(self) -> DataFrame:
        """Return one row per column with its inferred type, which is double only if every value is numeric."""
        lines = _with_parsed_fields(
            self.files.data_lines(places=_field_indices(list(self.files.columns)))
        )
        cell = F.get("fields", "place")
        counts = (
            lines.filter(F.col("malformed").isNull())
            .select("fields", F.posexplode("places").alias("number", "place"))
            .groupBy("number")
            .agg(
                F.count(csv_fields.replace_null_tokens(cell)).alias("filled"),
                F.count_if(csv_fields.is_invalid_number(cell)).alias("non_numeric"),
            )
        )
        columns = create_small_dataframe(
            counts.sparkSession,
            [
                (i, name, file_count)
                for i, (name, file_count) in enumerate(self.files.columns.items())
            ],
            "number int, column_name string, files bigint",
        )
        is_text = F.col("column_name").isin(list(self.text_columns)) | (
            F.col("non_numeric") > 0
        )
        column_stats = columns.join(counts, "number", "left").fillna(0).drop("number")
        return column_stats.withColumn(
            "data_type", F.when(is_text, "string").otherwise("double")
        )

    def _checked_lines(self, **per_file_columns: Column) -> DataFrame:
        """Return the data lines, flagged ``readable`` if they match the regex built from their header.

        A regex taken from a column is recompiled whenever it changes, which is slow when lines from different
        files are interleaved. The most common patterns are therefore inlined in the query plan as literals.
        """
        if "readable" in self.files.lines.columns:
            return self.files.data_lines(**per_file_columns)
        line, pattern = F.col("line"), self._pattern()
        layout = F.array_position(F.lit(self._common_patterns), pattern)
        lines = self.files.data_lines(
            layout=layout, rare_pattern=F.when(layout == 0, pattern), **per_file_columns
        )
        is_valid = F.when(
            F.col("layout") == 0,
            csv_fields.matches_pattern(line, F.col("rare_pattern")),
        )
        for i, common_pattern in enumerate(self._common_patterns, start=1):
            is_valid = is_valid.when(F.col("layout") == i, line.rlike(common_pattern))
        return lines.withColumn("readable", is_valid)

    @cached_property
    def _common_patterns(self) -> list[str]:
        pattern_counts = self.files.index.groupBy(
            self._pattern().alias("pattern")
        ).count()
        return [
            row.pattern
            for row in pattern_counts.orderBy(F.desc("count"), "pattern").take(
                COMMON_LAYOUTS
            )
        ]

    def _numeric(self) -> Column:
        return csv_fields.numeric_column_names(F.col("names"), self.text_columns)

    def _pattern(self) -> Column:
        return csv_fields.build_valid_line_pattern(self._numeric())

    def _typed(self, name: str, cell: Column) -> Column:
        value = csv_fields.replace_null_tokens(cell)
        return (
            csv_fields.unescape(value)
            if name in self.text_columns
            else value.try_cast("double")
        ).alias(name)


def _field_indices(columns: list[str]) -> Column:
    """Return each column's zero-based index in the header, or -1 if it is missing."""
    return F.transform(
        F.lit(columns), lambda name: F.array_position("names", name).cast("int") - 1
    )


def _with_parsed_fields(lines: DataFrame) -> DataFrame:
    """Add each line's parsed ``fields`` and a ``malformed`` reason for structural errors, ignoring column types."""
    line = F.col("line")
    too_many_fields = F.when(F.size("fields") > F.col("width"), "too_many_fields")
    malformed = F.when(
        csv_fields.has_malformed_quotes(line), "broken_quoting"
    ).otherwise(too_many_fields)
    return lines.withColumn(
        "fields", evaluate_once(csv_fields.split_fields(line))
    ).withColumn("malformed", malformed)
