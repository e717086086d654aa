"""Helpers for creating a Spark session and running independent Spark actions concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A training run or streaming query generates more classes than the default 100-entry codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # The JVM does not JIT-compile methods above this bytecode size, so Spark should generate smaller ones.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every Column operation costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Adaptive query execution renders the plan as text after every stage; the simple format is enough.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("lapsewatch").config(
        map={**SESSION_DEFAULTS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    threads: int = 8,
) -> list[Result]:
    """Apply ``func`` to every item in a thread pool, so that the resulting Spark jobs run concurrently.

    Results preserve the order of ``items``. The jobs inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
