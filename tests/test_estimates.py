"""Tests for approximate and iterative algorithms against exact brute-force results."""

import math
import random
from bisect import bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import accumulate, combinations, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapsewatch.operators import sketches
from lapsewatch.operators.auc import exact_auc, summarised_auc
from lapsewatch.operators.bootstrap import bootstrap_auc
from lapsewatch.operators.isotonic import fit_isotonic, find_pool_starts
from lapsewatch.operators.master import MEASURES
from lapsewatch.plans import evaluation, listening, memberships, quality
from lapsewatch.sources.tables import create_small_dataframe
from lapsewatch.statements import load_statement
from tests.support import LARGE_DATA_CONF, assert_same_rows, run_sql, sql_settings

CLASS_COUNTS_SCHEMA = "run_id string, score double, positives bigint, negatives bigint"


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def select(columns, statement_name, data_dir):
    return run_sql(
        f"SELECT {columns} FROM ({load_statement(statement_name)})", data_dir
    )[1]


def week_start(day):
    return day - timedelta(day.weekday())


def test_listener_estimates_are_within_five_percent(spark, data_dir):
    rows = select("msno, day", "dated_logs", data_dir)
    ids_by_period = defaultdict(list)
    first_day = min((day for _, day in rows), default=None)
    for msno, day in rows:
        for period in (
            ("day", day),
            ("week", week_start(day)),
            ("month", day.replace(day=1)),
            ("all", first_day),
        ):
            ids_by_period[period].append(msno)
    estimates = listening.approx_active_subscribers(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in estimates],
        [(*period, len(ids)) for period, ids in ids_by_period.items()],
    )
    for row in estimates:
        assert row.subscribers == pytest.approx(
            len(set(ids_by_period[row[:2]])), rel=0.05
        )


def test_returning_listener_estimates_are_within_five_percent(spark, data_dir):
    ids_by_week = defaultdict(set)
    for msno, day in select("msno, day", "dated_logs", data_dir):
        ids_by_week[week_start(day)].add(msno)
    estimates = listening.approx_returning_listeners(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in estimates], combinations(sorted(ids_by_week), 2)
    )
    for row in estimates:
        from_ids = ids_by_week[row.from_week]
        to_ids = ids_by_week[row.to_week]
        assert row.listeners == pytest.approx(len(from_ids), rel=0.05)
        assert row.returned == pytest.approx(
            len(from_ids & to_ids), abs=0.05 * len(from_ids | to_ids)
        )


def test_sketches_stay_within_error_bounds_at_capacity(spark):
    logs_df = spark.range(0, 600_000, 1, 6).selectExpr(
        "CASE WHEN id % 450 = 0 THEN 'heavy' WHEN id % 1100 = 1 THEN 'light' ELSE string(id % 400000) END AS msno",
        "double(if(id < 300000, 20240101, 20240108)) AS date",
    )
    retention = sketches.estimate_weekly_retention(
        sketches.build_weekly_listener_sketches(logs_df)
    ).first()
    week1_df, week2_df = (
        logs_df.filter(f"date = {day}").select("msno").distinct()
        for day in (20240101, 20240108)
    )
    assert retention[2:] == pytest.approx(
        (week1_df.count(), week1_df.intersect(week2_df).count()), rel=0.05
    )
    overall = (
        sketches.estimate_listeners_by_period(
            sketches.build_daily_listener_sketches(logs_df)
        )
        .filter("grain = 'all'")
        .first()
    )
    assert overall.subscribers == pytest.approx(
        week1_df.union(week2_df).distinct().count(), rel=0.05
    )
    [heavy_hitter] = sketches.find_heavy_hitters(logs_df).collect()
    assert (
        heavy_hitter.msno == "heavy"
        and heavy_hitter.estimated_rows == pytest.approx(1334, abs=600)
    )


@pytest.mark.parametrize("listeners", [5_000, 45_000])
def test_estimates_are_independent_of_duplicates_and_row_order(spark, listeners):
    logs_df = spark.range(0, 2 * listeners, 1, 1).selectExpr(
        "string(id div 2) AS msno", "double(if(id % 2 = 0, 20240101, 20240108)) AS date"
    )

    def collect_estimates(df):
        by_period_df = sketches.estimate_listeners_by_period(
            sketches.build_daily_listener_sketches(df)
        ).drop("log_rows")
        retention_df = sketches.estimate_weekly_retention(
            sketches.build_weekly_listener_sketches(df)
        )
        return sorted(by_period_df.collect()), retention_df.collect()

    assert collect_estimates(logs_df) == collect_estimates(
        logs_df.union(logs_df).repartition(5)
    )


def test_detects_all_shared_accounts(spark, data_dir):
    counts = Counter(
        msno for (msno,) in select("msno", "clean_logs", data_dir) if msno is not None
    )
    total_rows = counts.total()
    detected = {
        row.msno: row
        for row in quality.approx_shared_accounts(spark, data_dir).collect()
    }
    assert {msno for msno, n in counts.items() if n > total_rows / 500} <= set(detected)
    for msno, row in detected.items():
        assert (
            counts[msno] >= total_rows / 1000 >= abs(row.estimated_rows - counts[msno])
            and row.total_rows == total_rows
        )


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    secs_by_month = defaultdict(list)
    for day, secs in select("day, secs", "clean_logs", data_dir):
        if day and secs is not None:
            secs_by_month[day.replace(day=1)].append(secs)
    estimates = quality.approx_listening_quantiles(spark, data_dir).collect()
    assert len(estimates) == 7 * len(secs_by_month)
    for row in estimates:
        values = np.array(secs_by_month[row.month_start])
        min_rank = (values < row.total_secs).sum() + 1
        max_rank = (values <= row.total_secs).sum()
        tolerance = len(values) / 1000 + 1
        assert row.value_count == len(values) and min_rank <= max_rank
        assert (
            min_rank - tolerance <= len(values) * row.pct / 100 <= max_rank + tolerance
        )


def test_summarised_auc_is_close_to_exact_auc(spark, data_dir):
    exact = {row[0]: row[1:] for row in select("*", "roc_auc", data_dir)}
    estimates = {
        row[0]: row[1:] for row in evaluation.approx_roc_auc(spark, data_dir).collect()
    }
    assert estimates == {
        run_id: pytest.approx(metrics, abs=0.0012) for run_id, metrics in exact.items()
    }


def test_summarised_auc_handles_clustered_scores_and_large_counts(spark):
    class_counts_df = spark.range(0, 120_000, 1, 6).selectExpr(
        "string(id % 2) AS run_id",
        "if(id % 2 = 0, id * 1e-300, 1 - id * 1e-15) AS score",
        "if(id = 60000, 50000, bigint(pmod(hash(id), 120000) < id)) AS positives",
        "if(id = 501, 5000000000, id % 3) AS negatives",
    )
    exact, estimates = (
        sorted(auc_fn(class_counts_df, ["run_id"]).collect())
        for auc_fn in (exact_auc, summarised_auc)
    )
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    assert [row.auc for row in estimates] == pytest.approx(
        [row.auc for row in exact], abs=0.0012
    )


def test_bootstrap_interval_matches_analytic_interval(spark, data_dir):
    pairs = select("run_id, score, is_churn", "score_pairs", data_dir)
    intervals = evaluation.bootstrap_auc_interval(spark, data_dir).collect()
    assert {row.run_id for row in intervals} == {pair[0] for pair in pairs}
    for row in intervals:
        positives, negatives = (
            np.array([s for r, s, y in pairs if (r, y) == (row.run_id, label)])
            for label in (1, 0)
        )
        concordance = (1 + np.sign(positives[:, None] - negatives)) / 2
        std_error = np.sqrt(
            sum(
                concordance.mean(axis).var(ddof=1) / concordance.shape[1 - axis]
                for axis in (0, 1)
            )
        )
        assert (row.pairs, row.auc) == (
            sum(concordance.shape),
            pytest.approx(concordance.mean()),
        )
        assert [row.auc_low, row.auc_high] == pytest.approx(
            [row.auc - 1.96 * std_error, row.auc + 1.96 * std_error], abs=std_error
        )


def test_bootstrap_is_independent_of_partitioning(spark):
    rows = [
        ("r", n / 300, n % 3 * (1 + 5000 * (n == 200)), (300 - n) // 90)
        for n in range(300)
    ]
    class_counts_df = create_small_dataframe(
        spark,
        [*rows, ("one class", 0.5, 3, 0), ("two pairs", 0.5, 1, 1)],
        CLASS_COUNTS_SCHEMA,
    )
    single_task_result = sorted(bootstrap_auc(class_counts_df).collect())
    assert [row.run_id for row in single_task_result] == ["r", "two pairs"]
    with sql_settings(
        spark, {**LARGE_DATA_CONF, "spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        assert (
            sorted(bootstrap_auc(class_counts_df.orderBy(F.desc("score"))).collect())
            == single_task_result
        )
    assert (
        sorted(bootstrap_auc(class_counts_df, seed=1).collect()) != single_task_result
    )


def max_min_regression(counts):
    """Fit isotonic regression to (pairs, churners) counts using the max-min formula over all intervals."""
    pairs, churners = (np.array([0, *accumulate(column)]) for column in zip(*counts))
    fitted = np.zeros(len(counts))
    for start in range(len(counts)):
        rates = (churners[start + 1 :] - churners[start]) / (
            pairs[start + 1 :] - pairs[start]
        )
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(rates[::-1])[::-1]
        )
    return fitted


def assert_isotonic(rows):
    for run_id in {row.run_id for row in rows}:
        points = sorted(row for row in rows if row.run_id == run_id)
        expected = max_min_regression([(row.pairs, row.churners) for row in points])
        assert [row.calibrated for row in points] == pytest.approx(expected, abs=1e-12)


def test_isotonic_calibration_matches_least_squares_monotone_fit(spark, data_dir):
    rows = evaluation.isotonic_calibration(spark, data_dir).collect()
    counts_sql = f"SELECT run_id, score, count(*), sum(is_churn) FROM ({load_statement('score_pairs')}) GROUP BY ALL"
    assert_same_rows([row[:4] for row in rows], run_sql(counts_sql, data_dir)[1])
    assert_isotonic(rows)


def test_calibration_uses_nearest_threshold_at_or_below_score(
    spark, as_if_large, data_dir, tmp_path
):
    calibrated_df = evaluation.calibrated_scores(spark, data_dir, str(tmp_path))
    fitted = sorted(spark.read.parquet(f"{tmp_path}/calibration.parquet").collect())
    curves = {
        run_id: list(points)
        for run_id, points in groupby(fitted, key=lambda row: row.run_id)
    }

    def calibrate(run_id, score):
        return curves[run_id][
            max(0, bisect_right(curves[run_id], score, key=lambda row: row.score) - 1)
        ].calibrated

    scores = select("msno, run_id, score", "highest_scores", data_dir)
    assert_same_rows(calibrated_df, [(*row, calibrate(*row[1:])) for row in scores])


def test_scoring_drift_matches_reference_ks_and_psi(spark, awkward_dir):
    expected = []
    rows = select(f"is_churn, {', '.join(MEASURES)}", "model_inputs", awkward_dir)
    for column_index, name in enumerate(MEASURES, start=1):
        samples = [
            np.sort([row[column_index] for row in rows if row[0] in labels])
            for labels in ((0, 1), (None,))
        ]
        ecdfs = [
            np.searchsorted(sample, np.concatenate(samples), "right") / len(sample)
            for sample in samples
        ]
        bin_edges = np.unique(
            [samples[0][math.ceil(k * len(samples[0]) / 10) - 1] for k in range(1, 10)]
        )
        a, b = (
            np.bincount(np.searchsorted(bin_edges, sample), minlength=10) / len(sample)
            for sample in samples
        )
        a, b = np.maximum(a, 1e-4), np.maximum(b, 1e-4)
        ks = np.abs(np.subtract(*ecdfs)).max()
        psi = ((b - a) * np.log(b / a)).sum()
        expected.append((name, *map(len, samples), float(ks), float(psi)))
    assert_same_rows(quality.scoring_drift(spark, awkward_dir), expected)


def test_isotonic_pools_merge_across_partitions(spark, as_if_large):
    rng = random.Random(4)
    trends = {
        "falling": lambda n: 200 - n,
        "rising": lambda n: n,
        "noisy": lambda n: rng.randint(0, n),
    }
    rows = [
        (run_id, n / 200, churners_fn(n), 100)
        for run_id, churners_fn in trends.items()
        for n in range(200)
    ]
    calibrated = fit_isotonic(
        create_small_dataframe(spark, rows, CLASS_COUNTS_SCHEMA)
    ).collect()
    assert len(calibrated) == len(rows)
    assert_isotonic(calibrated)


def test_high_weight_violator_merges_long_increasing_sequence():
    counts = [*((2000, 500 + n) for n in range(1000)), (500_000, 0)]
    pairs, churners = np.array(counts * 2).T
    starts = find_pool_starts(pairs, churners, np.arange(len(pairs)) % len(counts) == 0)
    rates = np.add.reduceat(churners, starts) / np.add.reduceat(pairs, starts)
    fitted = np.repeat(rates, np.diff(starts, append=len(pairs)))
    assert fitted == pytest.approx(np.tile(max_min_regression(counts), 2))


def test_lifetime_values_match_value_iteration_over_all_transitions(spark, data_dir):
    payments_by_member = defaultdict(Counter)
    for msno, day, amount in select("msno, day, paid", "dated_payments", data_dir):
        if amount and amount > 0:
            payments_by_member[msno][day.year * 12 + day.month] += amount
    last_month = max(
        (max(monthly_payments) for monthly_payments in payments_by_member.values()),
        default=0,
    )
    transitions = defaultdict(list)

    def get_state(monthly_payments, current_month):
        paid_months = [month for month in monthly_payments if month <= current_month]
        return min(current_month - max(paid_months), 12), min(len(paid_months), 3)

    for monthly_payments in payments_by_member.values():
        for month in range(min(monthly_payments), last_month):
            transitions[get_state(monthly_payments, month)].append(
                (get_state(monthly_payments, month + 1), monthly_payments[month + 1])
            )
    mean_revenue = {
        state: np.mean([amount for _, amount in outgoing])
        for state, outgoing in transitions.items()
    }
    transition_counts = {
        state: Counter(next_state for next_state, _ in outgoing)
        for state, outgoing in transitions.items()
    }
    values = {}
    for _ in range(3000):
        values = {
            state: mean_revenue[state]
            + 0.99
            * sum(n * values.get(next_state, 0) for next_state, n in counts.items())
            / counts.total()
            for state, counts in transition_counts.items()
        }
    expected = [
        (
            *state,
            len(transitions[state]),
            float(mean_revenue[state]),
            float(values[state]),
        )
        for state in transitions
    ]
    assert_same_rows(memberships.lifetime_value_by_state(spark, data_dir), expected)
