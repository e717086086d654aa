"""Tests for distributed ranks, medians, folds and AUC against plain Python reference results."""

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lapsewatch.operators.auc import compute_auc
from lapsewatch.operators.folds import assign_folds, split_fold
from lapsewatch.operators.medians import group_medians, median_in_range
from lapsewatch.operators.ordering import running_totals
from lapsewatch.plans.training import stratified_folds
from lapsewatch.sources.tables import create_small_dataframe
from tests.support import assert_same_rows, pairwise_auc, run_sql

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_running_totals_accumulate_across_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, "large", "large", "large", *"abcdef"]), n, rng.randrange(9))
        for n in range(400)
    ]
    totals = running_totals(
        create_small_dataframe(spark, rows, "g string, v int, w int"),
        ["g"],
        [F.desc("v")],
        ["w"],
    )
    expected = [
        (
            g,
            v,
            w,
            sum(r[2] for r in rows if r[0] == g and r[1] >= v),
            sum(r[2] for r in rows if r[0] == g),
        )
        for g, v, w in rows
    ]
    assert_same_rows(totals, expected)


def test_running_totals_split_large_group_across_partitions(spark):
    totals = running_totals(
        spark.range(8000).selectExpr("'only' AS g", "id", "1 AS w"),
        ["g"],
        ["id"],
        ["w"],
    )
    partition_counts = (
        totals.groupBy(F.spark_partition_id()).agg(F.count("w_through")).collect()
    )
    assert max(row[1] for row in partition_counts) < 2000


def test_group_medians_interpolate(spark):
    rng = random.Random(2)
    rows = [
        (size, float(rng.randrange(6))) for size in range(1, 14) for _ in range(size)
    ]
    medians = group_medians(
        create_small_dataframe(
            spark, [*rows, (1, None), (99, None)], "g int, v double"
        ),
        ["g"],
        "v",
    )
    assert_same_rows(
        medians,
        [
            (g, statistics.median(v for size, v in rows if size == g))
            for g in range(1, 14)
        ],
    )


@pytest.mark.parametrize(
    "values",
    [
        [20, 30, 41, 50],
        [10],
        [90, 90, 10],
        [30 + n * 1e-12 for n in range(40)] + [30.001],
        [28.001, 28.002, 60, 61],
    ],
)
def test_median_in_range_is_exact_even_for_close_values(spark, values):
    df = create_small_dataframe(
        spark, [(v,) for v in [*values, 9.99, 90.01, None, float("nan")]], "v double"
    )
    assert median_in_range(df, "v", 10.0, 90.0) == statistics.median(values)


def test_median_in_range_is_none_without_values_in_range(spark):
    assert (
        median_in_range(
            create_small_dataframe(spark, [(0.0,)], "v double"), "v", 10.0, 90.0
        )
        is None
    )


def test_auc_counts_ties_as_half_and_requires_both_classes(spark):
    rng = random.Random(3)
    groups = {
        "textbook": [(0.1, 0), (0.5, 0), (0.5, 1), (0.9, 1)],
        "one class": [(0.3, 1), (0.4, 1), (0.2, 2)],
        "random": [
            (rng.choice([0.5, round(rng.random(), 2)]), rng.randrange(2))
            for _ in range(500)
        ],
    }
    rows = [(name, *pair) for name, pairs in groups.items() for pair in pairs]
    auc_df = compute_auc(
        create_small_dataframe(spark, rows, "g string, score double, is_churn int"),
        ["g"],
    ).select("g", "auc")
    assert_same_rows(
        auc_df,
        [
            ("textbook", 0.875),
            ("one class", None),
            ("random", pairwise_auc(groups["random"])),
        ],
    )


def assert_folds_balanced(rows):
    for subset in (
        rows,
        *([row for row in rows if row.is_churn == label] for label in (0, 1)),
    ):
        counts = Counter(row.fold for row in subset)
        sizes = [counts[fold] for fold in range(1, 6)]
        assert sum(sizes) == len(subset) and max(sizes) - min(sizes) <= 1


def test_folds_preserve_labelled_rows_and_class_balance(spark, awkward_dir):
    rows = stratified_folds(spark, awkward_dir).collect()
    _, labelled_rows = run_sql(
        "SELECT msno, is_churn::BIGINT FROM train WHERE is_churn IN (0, 1)", awkward_dir
    )
    assert_same_rows([row[:2] for row in rows], labelled_rows)
    assert_folds_balanced(rows)


def test_folds_depend_on_seed_but_not_partitioning(spark):
    labels = spark.range(900).selectExpr(
        "if(id < 300, 'copy', string(id)) AS msno", "bigint(id % 7 = 0) AS is_churn"
    )
    folds_df = assign_folds(labels)
    rows = sorted(folds_df.collect())
    assert_folds_balanced(rows)
    assert rows == sorted(
        assign_folds(
            labels.repartition(3).sortWithinPartitions(F.desc("msno"))
        ).collect()
    )
    assert [row.fold for row in rows] != [
        row.fold for row in sorted(assign_folds(labels, seed=1).collect())
    ]
    assert [split_df.count() for split_df in split_fold(folds_df, 2)] == [720, 180]
