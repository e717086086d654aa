"""Incremental materialized views that depend on each subscriber's rows and the stream's latest event date."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapsewatch.operators.joins import lookup_join
from lapsewatch.sources.batches import ChangeLog, CommitLog, UpsertTable
from lapsewatch.sources.storage import checkpoint
from lapsewatch.streaming.runtime import start

_NO_DATE_MARKER = "undated"


@dataclass(frozen=True)
class MaterializedView:
    """A result table with ``msno`` and ``columns`` (as DDL), maintained from mergeable partial aggregates.

    ``merge`` combines partial aggregates, preserving their schema. ``derive`` computes result rows from all partials
    of a set of subscribers, given the latest date in the column named by ``day``. ``passed`` takes the latest date
    before and after a batch, and returns a predicate matching stored partials whose subscribers must be recomputed.
    """

    name: str
    columns: str
    day: str
    merge: Callable[[DataFrame], DataFrame]
    derive: Callable[[DataFrame, Column], DataFrame]
    passed: Callable[[Column, Column], Column]

    def start(
        self, partials: DataFrame, folder: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that maintains the table from a stream of partial aggregates.

        Each batch stores its partials, and upserts results for its own subscribers and those matched by ``passed``.
        """
        spark = partials.sparkSession
        state = ChangeLog(spark, f"{folder}/parts", partials.schema, self.merge)
        results = self._table(spark, folder)
        day_log = _latest_day_log(spark, folder)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            incoming = checkpoint(self.merge(batch_df))
            existing = state.read(before=batch_id)
            previous_day = _latest_day_as_of_batch(day_log, batch_id)
            latest_day = max(
                filter(None, (previous_day, incoming.agg(F.max(self.day)).first()[0])),
                default=None,
            )
            day_log.finish(batch_id, str(latest_day or _NO_DATE_MARKER))

            affected_keys = incoming.unionByName(
                existing.filter(
                    self.passed(_date_literal(previous_day), _date_literal(latest_day))
                )
            ).select("msno")
            affected_partials = (
                lookup_join(existing, affected_keys.distinct(), ["msno"]).unionByName(
                    incoming
                )
                if batch_id
                else incoming
            )
            derived = self.derive(affected_partials, _date_literal(latest_day))
            upserts = derived.groupBy("msno").agg(
                F.collect_list(F.struct(*derived.drop("msno").columns)).alias("rows")
            )
            results.upsert(upserts, batch_id, removed=incoming if batch_id else None)
            state.add(incoming, batch_id)

        return start(partials, folder, process_batch, trigger_interval)

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the stored results, adding the stream's latest event date as ``latest_day``."""
        table = self._table(spark, folder)
        batch_count = table.batches()
        latest_day = _date_literal(
            _latest_day_as_of_batch(_latest_day_log(spark, folder), batch_count)
        )
        return table.read(before=batch_count).select(
            "msno", F.inline("rows"), latest_day.alias("latest_day")
        )

    def _table(self, spark: SparkSession, folder: str) -> UpsertTable:
        schema = f"msno string, rows array<struct<{self.columns}>>"
        return UpsertTable(spark, f"{folder}/{self.name}", schema, ["msno"])


def _latest_day_log(spark: SparkSession, folder: str) -> CommitLog:
    return CommitLog(spark, f"{folder}/latest_day")


def _latest_day_as_of_batch(day_log: CommitLog, batch_count: int) -> date | None:
    """Return the latest event date seen in the first ``batch_count`` batches, if any."""
    logged_day = day_log.note(batch_count - 1) if batch_count else _NO_DATE_MARKER
    return None if logged_day == _NO_DATE_MARKER else date.fromisoformat(logged_day)


def _date_literal(day: date | None) -> Column:
    return F.lit(day).cast("date")
