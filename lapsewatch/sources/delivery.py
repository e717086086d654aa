"""Read a feed's CSV files as numbered lines, each associated with its own file's header.

A delivery is either raw files or a line table (``file_name``, ``line_no``, ``line``) with one row per
line. Both are loaded as :class:`FeedFiles`: the lines, in their original partitions, and a small index with
one row per file block. No file has to be collected into a single task.
"""

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from lapsewatch.functions.csv_fields import parse_header
from lapsewatch.sources.storage import absolute_path, checkpoint, exists
from lapsewatch.sources.tables import SchemaError

LINE_TABLE_SCHEMA = "file_name string, line_no bigint, line string"

# If a feed's headers have more distinct names than this, its files are assumed to have no header line.
MAX_COLUMNS = 2000
MAX_BROADCAST_INDEX_BYTES = 256 * 2**20

_INDEX_BYTES_PER_FIELD = 256
_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"


@dataclass(frozen=True)
class FeedFiles:
    """The lines and header index of one feed's files.

    ``lines`` has ``file``, ``block``, ``position`` and ``line``. ``index`` has one row per file and block:
    ``file_name``, the header's column ``names``, ``header_no`` and ``shift``, the offset from position to line number.
    ``columns`` maps each header name, in order of first appearance, to the number of files that contain it.
    """

    lines: DataFrame
    index: DataFrame
    columns: dict[str, int]
    index_bytes: int

    def file_names(self) -> DataFrame:
        """Return one row per file, including header-only files."""
        return self.index.filter(F.col("block") == 0).select("file_name")

    def data_lines(self, **per_file_columns: Column) -> DataFrame:
        """Return the non-blank lines after each header, with the header's field count as ``width``.

        ``per_file_columns`` adds columns that are computed once from each header's ``names``.
        """
        layouts = self.index.withColumns(
            {"width": F.size("names"), **per_file_columns}
        ).drop("names")
        if self.index_bytes <= MAX_BROADCAST_INDEX_BYTES:
            layouts = F.broadcast(layouts)
        return (
            self.lines.join(layouts, ["file", "block"])
            .withColumn("line_no", F.col("position") + F.col("shift"))
            .filter((F.col("line_no") > F.col("header_no")) & (F.trim("line") != ""))
            .select(
                *self.lines.columns, "file_name", "line_no", "width", *per_file_columns
            )
        )


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a delivery stored as a Parquet table with one row per line."""
    return spark.read.schema(LINE_TABLE_SCHEMA).parquet(path)


def feed_from_line_table(
    line_table: DataFrame, feed: str, max_columns: int = MAX_COLUMNS
) -> FeedFiles | None:
    """Load the files under the ``feed`` directory of a line table. Return None if there are none."""
    lines = line_table.filter(F.col("file_name").startswith(f"{feed}/")).select(
        F.col("file_name").alias("file"),
        F.lit(0).alias("block"),
        F.col("line_no").alias("position"),
        "line",
    )
    index = lines.groupBy("file", "block").agg(
        F.min("position").alias("header_no"),
        F.min_by("line", "position").alias("header"),
    )
    return _build_feed_files(
        lines,
        index.withColumns({"file_name": F.col("file"), "shift": F.lit(0)}),
        max_columns,
    )


def feed_from_folder(
    spark: SparkSession, folder: str, pattern: str, max_columns: int = MAX_COLUMNS
) -> FeedFiles | None:
    """Load the files in ``folder`` that match ``pattern`` (a file, directory or glob). Return None if none match."""
    if not exists(spark, f"{folder}/{pattern}"):
        return None
    return feed_from_text(
        scan_text(_clone_session_with_fixed_splits(spark).read, f"{folder}/{pattern}"),
        folder,
        max_columns,
    )


def scan_text(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read text files in parallel, as a batch or a stream, recording each line's source file and block."""
    value = F.col("value")
    return reader.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.when(value.endswith("\r"), F.left(value, F.length(value) - 1))
        .otherwise(value)
        .alias("line"),
    )


def feed_from_text(
    text: DataFrame, folder: str, max_columns: int = MAX_COLUMNS
) -> FeedFiles | None:
    """Index the output of :func:`scan_text`. File names are relative to ``folder``."""
    lines = text.withColumn("position", F.monotonically_increasing_id())
    blocks = lines.groupBy("file", "block").agg(
        F.count("*").alias("lines"),
        F.min("position").alias("first_position"),
        F.min_by("line", "position").alias("first_line"),
    )
    file_window = Window.partitionBy("file").orderBy("block")
    lines_before = F.sum("lines").over(file_window) - F.col("lines")
    path = F.url_decode(
        F.replace(F.parse_url("file", F.lit("PATH")), F.lit("+"), F.lit("%2B"))
    )
    root = absolute_path(text.sparkSession, folder).rstrip("/") + "/"
    index = blocks.select(
        "file",
        "block",
        F.substr(path, F.lit(len(root) + 1)).alias("file_name"),
        (lines_before + 1 - F.col("first_position")).alias("shift"),
        F.lit(1).alias("header_no"),
        F.first("first_line").over(file_window).alias("header"),
    )
    return _build_feed_files(lines, index, max_columns)


def _clone_session_with_fixed_splits(spark: SparkSession) -> SparkSession:
    """Clone the session so that every scan uses the same file splits, which line positions depend on.

    Otherwise splits vary with the number of available cores and with settings the caller may change between scans.
    """
    clone = spark.newSession()
    inherited_conf = clone.conf.getAll
    for key, value in {
        _MIN_PARTITIONS_SETTING: str(spark.sparkContext.defaultParallelism),
        **spark.conf.getAll,
    }.items():
        try:
            if inherited_conf.get(key) != value:
                clone.conf.set(key, value)
        except AnalysisException as exc:
            # A builder records static configs on a running session, where they have no effect and cannot be set.
            if not exc.getCondition().startswith("CANNOT_MODIFY"):
                raise
    return clone


def _build_feed_files(
    lines: DataFrame, index: DataFrame, max_columns: int
) -> FeedFiles | None:
    index = checkpoint(
        index.withColumn("names", parse_header(F.col("header"))).drop("header")
    )
    # Divide each row's size among its column names, so the same small aggregation also estimates the index size.
    row_bytes = 2 * F.octet_length("file") + _INDEX_BYTES_PER_FIELD * F.size("names")
    bytes_per_name = row_bytes / F.size(F.array_distinct("names"))
    summary = (
        index.select(
            "*", F.posexplode(F.array_distinct("names")).alias("place", "name")
        )
        .groupBy("name")
        .agg(
            F.min(F.struct("file_name", "place")).alias("first_seen"),
            F.count_if(F.col("block") == 0).alias("files"),
            F.count_if(F.col("place") == 0).alias("blocks"),
            F.sum(bytes_per_name).alias("bytes"),
        )
        .take(max_columns + 1)
    )
    if not summary:
        return None
    if len(summary) > max_columns:
        raise SchemaError(
            f"The headers name more than {max_columns} columns. Do the files have headers?"
        )
    columns = {
        row.name: row.files for row in sorted(summary, key=lambda row: row.first_seen)
    }
    index_bytes = sum(row.bytes + 4 * len(columns) * row.blocks for row in summary)
    return FeedFiles(lines, index, columns, int(index_bytes))
