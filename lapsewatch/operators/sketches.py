"""Approximate aggregates from mergeable, bounded-size sketches. Raw logs are scanned once and never shuffled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.cleaning import finite, parse_yyyymmdd, sum_columns
from lapsewatch.functions.dates import month_start, week_start
from lapsewatch.operators.listening import dated_logs
from lapsewatch.operators.ordering import running_totals
from lapsewatch.sources.storage import checkpoint

# Distinct-count sketches keep 2^15 entries, for a standard error of about 0.6%.
SKETCH_BITS = 15
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# A quantile summary's rank error is at most 1 / (2 * points) + 1 / accuracy.
QUANTILE_SUMMARY_POINTS = 1000
QUANTILE_ACCURACY = 10_000

# With this many counters, the error in an account's estimated count is at most about 0.02% of all rows.
MAX_TRACKED_ACCOUNTS = 10_000
HEAVY_HITTER_THRESHOLD = 0.0015

# Maximum number of input partitions whose sketches are merged by a single task.
SKETCHES_PER_MERGE = 256


def build_daily_listener_sketches(logs: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of listeners per day. Ids are hashed first because sketches ignore empty strings."""
    listener_sketch = F.hll_sketch_agg(F.xxhash64("msno"), SKETCH_BITS).alias(
        "listeners"
    )
    return (
        dated_logs(logs)
        .groupBy("day")
        .agg(F.count("*").alias("log_rows"), listener_sketch)
    )


def estimate_listeners_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly, monthly and overall distinct listeners by merging daily sketches."""
    period_starts = {
        "day": F.col("day"),
        "week": week_start("day"),
        "month": month_start("day"),
        "all": F.lit(None),
    }
    periods = F.create_map(
        *(
            expr
            for grain, start in period_starts.items()
            for expr in (F.lit(grain), start)
        )
    )
    # The estimate depends on row order until two full sketches are merged; a self-union makes it deterministic.
    merged = F.hll_union(F.hll_union_agg("listeners"), F.hll_union_agg("listeners"))
    return (
        sketches.select("*", F.explode(periods).alias("grain", "start"))
        .groupBy("grain", "start")
        .agg(
            F.coalesce("start", F.min("day")).alias("period_start"),
            *sum_columns("log_rows"),
            F.hll_sketch_estimate(merged).alias("subscribers"),
        )
        .drop("start")
    )


def build_weekly_listener_sketches(logs: DataFrame) -> DataFrame:
    """Build a Theta sketch of listeners per week. Unlike HyperLogLog sketches, these can be intersected."""
    listener_weeks = _with_partition_group(
        dated_logs(logs).select("msno", week_start("day").alias("week"))
    )
    partials = listener_weeks.groupBy("week", "stretch").agg(
        F.theta_sketch_agg(F.xxhash64("msno"), SKETCH_BITS).alias("sketch")
    )
    # The union trims the sketch to its nominal size, making the result independent of partitioning.
    return partials.groupBy("week").agg(
        F.theta_union_agg("sketch", SKETCH_BITS).alias("listeners")
    )


def estimate_weekly_retention(sketches: DataFrame) -> DataFrame:
    """Estimate the retention triangle: how many of each week's listeners also listened in each later week."""
    # The unpartitioned window is safe because it only processes one date per week.
    later_weeks = F.collect_list("week").over(
        Window.orderBy("week").rowsBetween(1, Window.unboundedFollowing)
    )
    week_pairs = sketches.select(
        F.col("week").alias("from_week"), later_weeks.alias("later")
    ).select("from_week", F.explode("later").alias("to_week"))
    listener_count = F.theta_sketch_estimate("first")
    retained_count = F.theta_sketch_estimate(F.theta_intersection("first", "second"))
    return (
        week_pairs.join(sketches.toDF("from_week", "first"), "from_week")
        .join(sketches.toDF("to_week", "second"), "to_week")
        .select(
            "from_week",
            "to_week",
            listener_count.alias("listeners"),
            F.least(retained_count, listener_count).alias("returned"),
        )
    )


def build_quantile_summaries(
    rows: DataFrame, group_cols: Sequence[str], value: str
) -> DataFrame:
    """Compute ``QUANTILE_SUMMARY_POINTS`` evenly spaced quantiles of ``value`` per group key and partition group.

    Each point's ``weight`` is its summary's full row count, which scales all weights equally and keeps them integers.
    """
    midpoints = F.expr(
        f"array({', '.join(f'{(i + 0.5) / QUANTILE_SUMMARY_POINTS}D' for i in range(QUANTILE_SUMMARY_POINTS))})"
    )
    points = F.percentile_approx(value, midpoints, QUANTILE_ACCURACY)
    summaries = (
        _with_partition_group(rows)
        .groupBy(*group_cols, "stretch")
        .agg(F.count("*").alias("weight"), points.alias(value))
    )
    # The points depend on merge order, so checkpoint them to keep them stable across retries.
    return checkpoint(summaries).select(
        *group_cols, "weight", F.explode(value).alias(value)
    )


def estimate_monthly_quantiles(
    logs: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate monthly percentiles of listening seconds per log row, with a rank error of at most 0.06%."""
    values = logs.select(
        month_start(parse_yyyymmdd("date")).alias("month_start"),
        finite("total_secs").alias("total_secs"),
    )
    points = build_quantile_summaries(
        values.dropna(), ["month_start"], "total_secs"
    ).groupBy(*values.columns)
    ranked = running_totals(
        points.agg(*sum_columns("weight")), ["month_start"], ["total_secs"], ["weight"]
    )
    return (
        ranked.withColumn("pct", F.explode(F.lit(list(percentiles))))
        .filter("weight_through >= (weight_total div 100) * pct")
        .groupBy(
            "month_start",
            "pct",
            F.expr(f"weight_total div {QUANTILE_SUMMARY_POINTS}").alias("value_count"),
        )
        .agg(F.min("total_secs").alias("total_secs"))
    )


def find_heavy_hitters(
    logs: DataFrame, min_share: float = HEAVY_HITTER_THRESHOLD
) -> DataFrame:
    """Find accounts estimated to have at least ``min_share`` of all log rows, using frequent-items sketches.

    Each partition group's error is bounded by a fixed fraction of its rows, so the same relative bound holds overall.
    """
    partials = checkpoint(sketch_frequent_accounts(logs))
    estimates = partials.select(F.inline("candidates").alias("msno", "rows")).groupBy(
        "msno"
    )
    return (
        estimates.agg(F.sum("rows").alias("estimated_rows"))
        .withColumn("total_rows", partials.agg(F.sum("rows")).scalar())
        .filter(F.col("estimated_rows") >= F.col("total_rows") * min_share)
    )


def sketch_frequent_accounts(logs: DataFrame) -> DataFrame:
    """Return the row count (``rows``) and approximate top-k accounts (``candidates``) per partition group."""
    candidates = F.expr(
        f"approx_top_k(msno, {MAX_TRACKED_ACCOUNTS}, {MAX_TRACKED_ACCOUNTS})"
    )
    partition_groups = _with_partition_group(
        logs.filter(F.col("msno").isNotNull()).select("msno")
    ).groupBy("stretch")
    return partition_groups.agg(
        candidates.alias("candidates"), F.count("*").alias("rows")
    )


def _with_partition_group(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "stretch", F.floor(F.spark_partition_id() / SKETCHES_PER_MERGE)
    )
