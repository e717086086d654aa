"""Tests for the master table and derived features against a small hand-computed example."""

import logging

import pytest

from lapsewatch.models.features import FeatureDeriver, FeatureDeriverModel
from lapsewatch.operators.master import MEASURES, PROFILE_COLUMN_NAMES
from lapsewatch.plans.features import (
    InvalidDatesError,
    derive_features,
    master_features,
)
from lapsewatch.sources.tables import create_small_dataframe
from tests.support import assert_same_rows, rows_to_dicts, write_tables


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    """Write the example tables. Unlabelled subscriber z sets the snapshot date (March 31) and trend cutoff (March 15)."""
    return write_tables(
        tmp_path_factory.mktemp("example"),
        train=rows_to_dicts(
            "msno is_churn",
            ("a", 1),
            ("b", 0),
            ("c", 0),
            ("d", 1),
            ("e", None),
            ("f", 0),
        ),
        members=rows_to_dicts(
            "msno city bd gender registered_via registration_init_time",
            ("a", "05", 18, "Male", "3", 20131223),
            ("b", "13", 80, None, "7", 20150101),
            ("c", "1", 0, "female", "9", 20160229),
            ("e", "1", 25, "FEMALE", "4", 20170101),
            ("f", "4", 10, "male", "7", None),
            ("z", "1", 40, "male", "7", 20140101),
        ),
        payments=rows_to_dicts(
            "msno payment_method_id payment_plan_days actual_amount_paid transaction_date is_cancel",
            ("a", "41", 30, 149, 20170301, 0),
            ("a", "41", 7, 0, 20170320, 1),
            ("b", None, 30, 99, 20170228, 1),
            ("c", "36", None, None, 20170315, 0),
            ("z", "41", 30, 149, 20170331, 0),
        ),
        user_logs=rows_to_dicts(
            "msno date num_25 num_50 num_75 num_985 num_100 num_unq total_secs",
            ("a", 20170314, 1, 0, 0, 0, 3, 4, 100),
            ("a", 20170315, 0, 1, 0, 0, 1, 2, 50),
            ("a", 20170315, 0, 0, 1, 0, 1, 1, 25),
            ("b", 20170320, 1, None, 0, 0, 5, 3, 200),
            ("c", 20170101, 2, 0, 0, 0, 0, 2, 40),
            ("c", None, 0, 0, 0, 1, 1, 2, 60),
            ("z", 20170330, 0, 0, 0, 0, 1, 1, 10),
        ),
    )


def test_master_measures(spark, example_dir, tmp_path):
    master = master_features(spark, example_dir, str(tmp_path), strict=True)
    assert master.columns == ["msno", "is_churn", *PROFILE_COLUMN_NAMES, *MEASURES]
    default_measures = (0, 0, 0, 0, 0, -1, 0, 0, 0, 0, 0, 0, 0, 0, 0)
    expected = [
        ("a", 1, 2, 149, 18.5, 1, 1, 11, 175, 7, 8, 5, 3, 1, 100, 2, 75),
        ("b", 0, 0, 99, 30, 1, 0, 31, 200, 3, 0, 5, 1, 0, 0, 1, 200),
        ("c", 0, 1, 0, 0, 0, 0, 16, 100, 4, 4, 1, 1, 1, 40, 0, 0),
        ("d", 1, *default_measures),
        ("e", -1, *default_measures),
        ("f", 0, *default_measures),
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/master_features.parquet").drop(
            *PROFILE_COLUMN_NAMES
        ),
        expected,
    )


def test_derived_features(spark, example_dir):
    features = derive_features(spark, example_dir)
    assert len(features.columns) == 32
    ratios = ("avg_payment_value", "cancel_rate", "completion_rate", "secs_trend_ratio")
    columns = [
        "msno",
        "bd",
        "age_group",
        "gender",
        *(f"round({name}, 6)" for name in ratios),
        "activity_trend_abs",
    ]
    expected = [
        ("a", 18, "19-25", "male", 74.499963, 0.5, 0.625, 0.75, 1),
        ("b", 80, "Unknown", "unknown", 99_000_000, 1, 1, 10, 1),
        ("c", 21.5, "19-25", "female", 0, 0, 0.25, 0, -1),
        ("d", 21.5, "19-25", "unknown", 0, 0, 0, 0, 0),
        ("e", 25, "26-35", "female", 0, 0, 0, 0, 0),
        ("f", 10, "0-18", "male", 0, 0, 0, 0, 0),
    ]
    assert_same_rows(features.selectExpr(*columns), expected)


def test_invalid_dates_are_logged_or_raise_in_strict_mode(spark, tmp_path, caplog):
    logs = rows_to_dicts(
        "msno date", ("a", 20240230), ("a", None), ("a", float("nan")), ("a", 20240229)
    )
    data_dir = write_tables(
        tmp_path / "data",
        train=rows_to_dicts("msno is_churn", ("a", 1)),
        user_logs=logs,
    )
    with pytest.raises(InvalidDatesError, match="user_logs has 1 rows"):
        master_features(spark, data_dir, str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out").exists()

    with caplog.at_level(logging.INFO, "lapsewatch"):
        assert master_features(spark, data_dir).first().active_days == 1
    assert "user_logs has 1 rows with an impossible date" in caplog.text
    assert "1 rows and 22 columns" in caplog.text


def test_skips_features_with_missing_input_columns(spark):
    df = create_small_dataframe(
        spark,
        [(10.0, 4, 6.0)],
        "total_secs_played double, active_days bigint, total_payment double",
    )
    deriver = FeatureDeriver().fit(df)
    assert deriver.median_age == 28
    assert deriver.transform(df).columns == [*df.columns, "avg_secs_played_daily"]


def test_saved_median_imputes_age_in_new_data(spark, tmp_path):
    FeatureDeriver().fit(
        create_small_dataframe(spark, [(20,), (30,), (41,), (50,)], "bd double")
    ).save(str(tmp_path / "state"))
    new_df = create_small_dataframe(spark, [(None,), (70,)], "bd double")
    reloaded = FeatureDeriverModel.load(str(tmp_path / "state"))
    assert_same_rows(reloaded.transform(new_df), [(35.5, "36-50"), (70, "51-80")])
