"""Idempotent batch writers for Parquet tables. Each assumes a single writer."""

from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lapsewatch.sources.storage import exists, list_names, write_text
from lapsewatch.sources.tables import (
    MissingTableError,
    create_small_dataframe,
    table_path,
    write_table,
)

# A change log is compacted once it has this many segments, which bounds what a reader has to merge.
MAX_PIECES = 16


@dataclass(frozen=True)
class CommitLog:
    """Tracks committed batches, numbered from 0, each with a note. Markers are empty files, so commits are atomic."""

    spark: SparkSession
    path: str

    def count(self) -> int:
        """Return the number of committed batches, using exponential search to avoid listing all markers."""
        bound = 1
        while self.note(bound - 1) is not None:
            bound *= 2
        return bisect_left(
            range(bound - 1),
            True,
            bound // 2,
            key=lambda number: self.note(number) is None,
        )

    def note(self, number: int) -> str | None:
        """Return a batch's commit note, or None if the batch is not committed."""
        return next(iter(list_names(self.spark, f"{self.path}/{number}")), None)

    def finish(self, number: int, note: str) -> None:
        """Mark a batch as committed. The note must be a valid file name."""
        write_text(self.spark, f"{self.path}/{number}/{note}", "")


@dataclass(frozen=True)
class AppendTable:
    """An append-only table with one ``batch=N`` partition per batch. A replayed batch overwrites its partition."""

    spark: SparkSession
    path: str

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's rows and return a DataFrame that reads them back."""
        return write_table(rows, f"{self.path}/batch={batch_id}")

    def read(self, schema: StructType | str, before: int | None = None) -> DataFrame:
        """Read all rows, or only those from batches earlier than ``before``."""
        if not exists(self.spark, self.path):
            return create_small_dataframe(self.spark, [], schema)
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        df = self.spark.read.schema(
            StructType([*fields, StructField("batch", LongType())])
        ).parquet(self.path)
        return (df if before is None else df.filter(F.col("batch") < before)).drop(
            "batch"
        )


@dataclass(frozen=True)
class DatePartitionedTable:
    """An append-only table optimized for reads that filter on its ``day`` column.

    Only the requested month partitions are listed. Files are sorted by day, so Parquet statistics skip other days.
    """

    spark: SparkSession
    path: str

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch's rows. A replayed batch overwrites its own partitions."""
        df = rows.withColumns(
            {"month": F.trunc("day", "month"), "batch": F.lit(batch_id)}
        )
        writer = df.sortWithinPartitions("month", "batch", "day").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path, "overwrite", ["month", "batch"], compression="zstd")

    def read_batch(self, schema: StructType, batch_id: int) -> DataFrame:
        """Read the rows written by one batch."""
        pattern = f"{self.path}/month=*/batch={batch_id}"
        if not exists(self.spark, pattern):
            return create_small_dataframe(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(pattern)
            .select(schema.names)
        )

    def read(
        self, schema: StructType, days: Collection[date], before: int | None = None
    ) -> DataFrame:
        """Read the rows for ``days``, from all batches or only those earlier than ``before``."""
        months = {f"month={day.replace(day=1)}" for day in days}.intersection(
            list_names(self.spark, self.path)
        )
        if not months:
            return create_small_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(
            StructType([*schema, StructField("batch", LongType())])
        )
        df = reader.option("basePath", self.path).parquet(
            *(f"{self.path}/{month}" for month in sorted(months))
        )
        filtered_df = df if before is None else df.filter(F.col("batch") < before)
        return filtered_df.filter(
            f"day IN ({', '.join(f'DATE {str(day)!r}' for day in days)})"
        ).select(schema.names)


@dataclass(frozen=True)
class ChangeLog:
    """A log with one segment per batch, which ``merge`` can compact into fewer rows of the same ``schema``.

    Each batch writes only its own segment. Every ``MAX_PIECES`` batches, that segment is a compacted snapshot that
    supersedes the earlier ones. Segments rotate through twice that many directories, so none is overwritten in use.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    merge: Callable[[DataFrame], DataFrame]

    def add(self, rows: DataFrame, batch_id: int) -> bool:
        """Write and commit a batch's rows. Return False if the batch was already committed."""
        if self._journal.note(batch_id) is not None:
            return False
        active_batches = self._live(batch_id)
        if len(active_batches) >= MAX_PIECES:
            rows = self.merge(self.read(before=batch_id).unionByName(rows))
            active_batches = range(batch_id, batch_id)
        write_table(rows, self._piece(batch_id))
        self._journal.finish(batch_id, str(active_batches.start))
        return True

    def batches(self) -> int:
        """Return the number of committed batches."""
        return self._journal.count()

    def read(self, before: int | None = None) -> DataFrame:
        """Read the unmerged rows as of the latest commit, or as of the batch preceding ``before``."""
        segment_paths = [
            self._piece(number)
            for number in self._live(self.batches() if before is None else before)
        ]
        if not segment_paths:
            return create_small_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*segment_paths)

    @property
    def _journal(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.path}/finished")

    def _live(self, before: int) -> range:
        return range(int(self._journal.note(before - 1)) if before else 0, before)

    def _piece(self, number: int) -> str:
        return f"{self.path}/piece-{number % (2 * MAX_PIECES)}"


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table keyed by ``keys``. Batches log their changes, and reads return the latest row per key."""

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]

    def upsert(
        self, rows: DataFrame, batch_id: int, removed: DataFrame | None = None
    ) -> bool:
        """Delete the keys in ``removed``, then upsert ``rows``. Return False if the batch was already committed."""
        changes = rows.withColumn("_version", F.lit(2 * batch_id + 1).cast("long"))
        if removed is not None:
            tombstones = removed.select(
                *self.keys, F.lit(2 * batch_id).cast("long").alias("_version")
            ).distinct()
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        return self._log.add(changes, batch_id)

    def batches(self) -> int:
        """Return the number of committed batches."""
        return self._log.batches()

    def read(
        self,
        before: int | None = None,
        narrow: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot as of the batch preceding ``before``.

        ``narrow`` filters the change log before the shuffle. It must filter on key columns only.
        """
        changes = self._log.read(before)
        return self._latest(narrow(changes) if narrow else changes).drop("_version")

    @property
    def _log(self) -> ChangeLog:
        return ChangeLog(
            self.spark, self.path, f"{self.schema}, _version long", self._latest
        )

    def _latest(self, changes: DataFrame) -> DataFrame:
        """Return the latest row per key, excluding deleted keys.

        Tombstones have even versions and upserts odd ones, so an upsert supersedes a delete in the same batch.
        """
        latest = F.max_by(
            F.struct(*changes.drop(*self.keys).columns), "_version"
        ).alias("_latest")
        return (
            changes.groupBy(*self.keys)
            .agg(latest)
            .select(*self.keys, "_latest.*")
            .filter("_version % 2 = 1")
        )


@dataclass(frozen=True)
class TableTransaction:
    """One batch's update of :class:`VersionedTables`, which reads the previous version and writes the next."""

    number: int
    old_folder: str | None
    new_folder: str

    def read(self, name: str, like: DataFrame) -> DataFrame:
        """Read the table's previous version with the schema of ``like``. It is empty for the first batch."""
        spark = like.sparkSession
        if self.old_folder is None:
            return create_small_dataframe(spark, [], like.schema)
        return spark.read.schema(like.schema).parquet(table_path(self.old_folder, name))

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Write the table's new version and return a DataFrame that reads it back."""
        return write_table(rows, table_path(self.new_folder, name))

    def merge(
        self, name: str, rows: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Union the old and new rows, apply ``merge_fn`` and write the result. ``merge_fn`` must keep the columns."""
        return self.write(name, merge_fn(self.read(name, like=rows).unionByName(rows)))


@dataclass(frozen=True)
class VersionedTables:
    """A group of tables that each batch rewrites atomically from their previous version.

    Batches alternate between two directories, so the version being read is never the one being overwritten. A
    batch is committed once its marker file exists; a run that stops earlier leaves the previous version current.
    """

    spark: SparkSession
    folder: str

    def revisions(self) -> int:
        """Return the number of committed batches."""
        return self._journal.count()

    def apply(
        self, batch: str, update_fn: Callable[[TableTransaction], object]
    ) -> bool:
        """Call ``update_fn`` to rewrite every table, unless ``batch`` is already committed. Return whether it ran."""
        name = f"batch-{quote(batch, safe='')}"
        attempts_dir = f"{self.folder}/attempts/{name}"
        if any(
            self._journal.note(int(version)) == name
            for version in list_names(self.spark, attempts_dir)
        ):
            return False
        version = self.revisions()
        update_fn(
            TableTransaction(
                version,
                self._copy(version - 1) if version else None,
                self._copy(version),
            )
        )
        write_text(self.spark, f"{attempts_dir}/{version}", "")
        self._journal.finish(version, name)
        return True

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        if not (count := self.revisions()):
            raise MissingTableError(f"No batch has been applied to {self.folder} yet.")
        return self.spark.read.parquet(table_path(self._copy(count - 1), name))

    @property
    def _journal(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.folder}/applied")

    def _copy(self, number: int) -> str:
        return f"{self.folder}/copy-{number % 2}"
