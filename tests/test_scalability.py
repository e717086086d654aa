"""Tests for the physical plan properties that jobs need to scale to a large cluster."""

import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lapsewatch.jobs import JOBS
from lapsewatch.operators import auc, comparison, joins, master, profiling, sketches
from lapsewatch.plans.features import plan_master, read_measures
from lapsewatch.sources.storage import checkpoint, get_shared_folder
from lapsewatch.statements import load_statement
from tests.support import assert_matches_sql, assert_same_rows, sql_settings

pytestmark = pytest.mark.usefixtures("as_if_large")

# Jobs that build a single lazy plan over the two large tables.
SCANNING_JOBS = [
    "payment_rollup",
    "usage_rollup",
    "validate_inputs",
    "key_coverage",
    "monthly_listening",
    "listening_streaks",
    "rolling_usage",
    "active_subscribers_daily",
    "declining_listeners",
    "recently_inactive_subscribers",
    "membership_spells",
    "membership_survival",
    "renewal_features",
    "promo_conversion",
    "cohort_lifetime_value",
    "revenue_at_risk",
    "usage_before_cancellation",
    "usage_by_plan",
]

# HotSpot interprets methods with more bytecode than this instead of compiling them.
JIT_LIMIT = 8000


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("name", SCANNING_JOBS)
def test_large_scans_use_compiled_code_and_equi_joins(spark, tiny_dir, explain, name):
    with sql_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result = JOBS[name](spark, tiny_dir)
        assert not re.search(
            "Cartesian|NestedLoop|Python|Pandas|BroadcastExchange", explain(result)
        )
        assert (
            max(
                map(
                    int,
                    re.findall(r"maxMethodCodeSize:(\d+)", explain(result, "codegen")),
                )
            )
            < JIT_LIMIT
        )


def test_master_plan_scans_logs_once_for_measures_and_once_for_dates(
    spark, tiny_dir, explain
):
    scans = re.findall(
        r"ReadSchema: struct<(.*)>", explain(plan_master(spark, tiny_dir), "formatted")
    )
    assert (
        sum("total_secs" in scan for scan in scans) == 1
        and scans.count("date:double") == 1
    )
    assert not any("loaded_on" in scan or "plan_list_price" in scan for scan in scans)


def test_both_master_joins_split_skewed_partitions(spark, tiny_dir, explain):
    labels = spark.range(0, 90_000, 1, 12).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS msno",
        "1D AS is_churn",
        "rand(1) AS incompressible",
    )
    members = spark.range(90_000).selectExpr("string(id) AS msno", "'1' AS city")
    skew_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with sql_settings(spark, skew_conf):
        master_df = master.master_table(labels, members, read_measures(spark, tiny_dir))
        assert len(master_df.collect()) == 90_000
        assert explain(master_df).count("SortMergeJoin(skew=true)") == 2


def count_rows_per_partition(df):
    return Counter(df.select(F.spark_partition_id()).collect()).values()


def test_hot_profile_key_is_salted_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    labels = spark.range(-2, 10).selectExpr(
        "nullif(string(id), '-1') AS msno", "1D AS is_churn"
    )
    members = spark.range(9000).selectExpr(
        "string(if(id < 3000, 0, id - 3000 + 1)) AS msno", "string(id) AS city"
    )
    joined = master.join_labels_to_profiles(labels, members)
    assert_same_rows(joined, labels.join(members, "msno", "left"))
    assert max(count_rows_per_partition(joined)) < 1000


def test_hot_key_salting_is_deterministic_regardless_of_row_order(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)

    def join_with_partition_ids(city_expr):
        members = spark.range(0, 1000, 1, 1).selectExpr(
            "string(id div 1000) AS msno", f"{city_expr} AS city"
        )
        joined = joins.fan_out_join(
            spark.range(1).selectExpr("string(id) AS msno"), members, "msno"
        )
        return joined.withColumn("task", F.spark_partition_id())

    assert_same_rows(join_with_partition_ids("id"), join_with_partition_ids("999 - id"))


def test_rows_with_hot_keys_are_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 2)
    df = spark.range(0, 8000, 1, 8).selectExpr("id", "if(id % 4 = 0, id, -1) AS value")
    joined = joins.broadcast_hot_keys_join(
        df, df.groupBy("value").count().selectExpr("*", "-value"), ["value"], "count"
    )
    assert_same_rows(joined, df.selectExpr("value", "id", "-value"))
    assert max(count_rows_per_partition(joined)) < 1000


@pytest.mark.parametrize("name", ["feature_correlations", "auc_difference_test"])
def test_results_match_sql_with_low_broadcast_limit_and_batched_runs(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 5)
    monkeypatch.setattr(comparison, "RUNS_PER_GROUP", 3)
    assert_matches_sql(
        JOBS[name](spark, awkward_dir), load_statement(name), awkward_dir
    )


def test_run_comparison_checkpoints_counts_instead_of_a_row_per_subscriber_and_pair(
    spark, monkeypatch
):
    checkpoints = []
    monkeypatch.setattr(
        comparison,
        "checkpoint",
        lambda df: checkpoints.append(checkpoint(df)) or checkpoints[-1],
    )
    labels = spark.range(500).selectExpr("string(id) AS msno", "id % 2 AS is_churn")
    scores = spark.range(4000).selectExpr(
        "string(id % 500) msno", "string(id div 500) run_id", "id % 3 / 2 score"
    )
    assert comparison.paired_auc_test(scores, labels).count() == 28
    assert max(df.count() for df in checkpoints) <= 4000


def test_ranks_of_frequent_values_use_broadcast_join(spark, explain):
    df = spark.range(1000).selectExpr("id % 2 AS is_churn", "0 AS total_payment")
    assert "BroadcastHashJoin [variable" in explain(
        profiling.correlations(df, df.columns)
    )


def test_sketch_merging_is_distributed_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(sketches, "SKETCHES_PER_MERGE", 2)
    logs = spark.range(0, 240_000, 1, 8).selectExpr(
        "if(id % 400 = 0, 'shared', string(id)) AS msno"
    )
    assert [
        row.rows
        for row in sketches.sketch_frequent_accounts(logs).select("rows").collect()
    ] == [60_000] * 4
    [heavy_hitter] = sketches.find_heavy_hitters(logs).collect()
    assert heavy_hitter == ("shared", pytest.approx(600, abs=240), 240_000)


def test_approximate_quantiles_and_auc_are_accurate_for_disjoint_partition_ranges(
    spark, monkeypatch
):
    monkeypatch.setattr(sketches, "SKETCHES_PER_MERGE", 3)
    logs = spark.range(0, 240_000, 1, 8).selectExpr(
        "20240105D AS date", "double(id) AS total_secs"
    )
    weight_counts = (
        sketches.build_quantile_summaries(logs, [], "total_secs")
        .groupBy("weight")
        .count()
    )
    assert_same_rows(weight_counts, [(90_000, 2000), (60_000, 1000)])
    quantiles = {
        row.pct: (row.value_count, row.total_secs)
        for row in sketches.estimate_monthly_quantiles(logs).collect()
    }
    assert quantiles == {
        pct: (240_000, pytest.approx(2400 * pct, abs=144))
        for pct in sketches.PERCENTILES
    }

    score_counts = logs.selectExpr(
        "0 run_id",
        "total_secs score",
        "bigint(total_secs / 5e4) positives",
        "1L negatives",
    )
    exact, estimate = (
        auc_fn(score_counts, ["run_id"]).first()
        for auc_fn in (auc.exact_auc, auc.summarised_auc)
    )
    assert tuple(estimate) == pytest.approx(tuple(exact), abs=0.0012)


@pytest.mark.parametrize(
    ("limit", "strategy"), [(3, "BroadcastHashJoin"), (2, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_row_limit(
    spark, explain, monkeypatch, limit, strategy
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    joined = joins.lookup_join(spark.range(10), spark.range(3), ["id"])
    assert strategy in explain(joined) and joined.count() == 3


@pytest.mark.parametrize("words", [32, joins.FILTER_WORDS])
def test_bloom_prefilter_keeps_all_matches_with_few_false_positives_and_no_shuffle(
    spark, explain, monkeypatch, words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    df = spark.range(20_000).selectExpr("string(id % 10000) AS key")
    filtered_df = joins.bloom_prefilter(
        df, spark.range(100).selectExpr("string(id) AS key"), ["key"]
    )
    assert "hashpartitioning(key" not in explain(
        filtered_df
    ) and "BroadcastHashJoin" in explain(filtered_df)
    key_counts = Counter(row.key for row in filtered_df.collect())
    assert (
        set(key_counts.values()) == {2}
        and set(map(str, range(100))) <= set(key_counts)
        and len(key_counts) < 300
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_shared_folder_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_shared_folder(spark)
