"""Boundary tests for column expressions."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lapsewatch.functions import activity, cleaning, csv_fields, profiles, ratios, risk
from lapsewatch.sources.tables import create_small_dataframe
from tests.awkward import INF, NAN, EDGE_CASE_DATES
from tests.support import sql_settings


def evaluate(spark, expression, values, data_type="double"):
    df = create_small_dataframe(
        spark, [(value,) for value in values], f"x {data_type}"
    ).coalesce(1)
    return [row[0] for row in df.select(expression).collect()]


def test_finite_replaces_nan_and_infinities_with_null(spark):
    assert evaluate(spark, cleaning.finite("x"), [1.5, NAN, INF, -INF, None]) == [
        1.5,
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_yyyymmdd_matches_python_date(spark, ansi):
    def parse_expected_date(number):
        try:
            return (
                date(number // 10000, number // 100 % 100, number % 100)
                if number >= 10**7
                else None
            )
        except ValueError:
            return None

    numbers = [
        year * 10000 + mmdd
        for year in (999, 1000, 1582, 1900, 2000, 2023, 2024, 9999)
        for mmdd in range(1400)
    ]
    with sql_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, cleaning.parse_yyyymmdd("x"), numbers) == list(
            map(parse_expected_date, numbers)
        )
        assert set(evaluate(spark, cleaning.parse_yyyymmdd("x"), EDGE_CASE_DATES)) == {
            None
        }


def test_truncate_to_long_rounds_toward_zero_and_saturates(spark):
    values = evaluate(
        spark, cleaning.truncate_to_long(F.col("x")), [2.9, -2.9, None, 1e300, -1e300]
    )
    assert values == [2, -2, None, 2**63 - 1, -(2**63)]


def test_promo_flag_is_set_only_for_zero_amounts(spark):
    assert evaluate(
        spark, activity.promo_flag(F.col("x")), [0, -0.0, 0.01, -5, None, NAN]
    ) == [1, 1, 0, 0, 0, 0]


def test_invalid_ages_are_imputed_with_median(spark):
    ages = evaluate(
        spark, profiles.impute_age(F.col("x"), 21.5), [9, 10, 90, 91, NAN, None]
    )
    assert ages == [21.5, 10, 90, 21.5, 21.5, 21.5]


def test_age_groups_include_lower_bound(spark):
    groups = evaluate(
        spark, profiles.age_group(F.col("x")), [17.9, 18, 25, 35, 50, 79, 80, 90]
    )
    assert groups == [
        "0-18",
        "19-25",
        "26-35",
        "36-50",
        "51-80",
        "51-80",
        "Unknown",
        "Unknown",
    ]


def test_ratios_apply_epsilon_and_clamp_to_bounds(spark):
    x, one, zero = F.col("x"), F.lit(1), F.lit(0)
    assert evaluate(spark, ratios.ratio(x, zero), [99]) == [pytest.approx(9.9e7)]
    assert evaluate(spark, ratios.rate(x, one), [1, 5, -1, None]) == [
        1 / 1.000001,
        1,
        0,
        None,
    ]
    assert evaluate(spark, ratios.trend_ratio(x, one), [50, -50, None]) == [
        10,
        -50 / 1.000001,
        0,
    ]


def test_boundary_score_falls_in_lower_risk_band(spark):
    assert evaluate(spark, risk.risk_band(F.col("x")), [0.2, 0.21, 0.5, 0.51]) == [
        "low",
        "medium",
        "medium",
        "high",
    ]
    assert evaluate(spark, risk.predicted_class(F.col("x")), [0.5, 0.51]) == [0, 1]


FIELDS = st.tuples(st.text('a", \r é\U0001f3b5', max_size=5), st.booleans())


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    records=st.lists(st.lists(FIELDS, min_size=1, max_size=5), min_size=10, max_size=30)
)
def test_quoted_csv_fields_round_trip(spark, records):
    def encode_field(text, force_quotes):
        return (
            '"' + text.replace('"', '""') + '"'
            if force_quotes or set(text) & set('",')
            else text
        )

    lines = [",".join(encode_field(*field) for field in record) for record in records]
    assert not any(
        evaluate(spark, csv_fields.has_malformed_quotes(F.col("x")), lines, "string")
    )
    fields = F.transform(csv_fields.split_fields(F.col("x")), csv_fields.unescape)
    assert evaluate(spark, fields, lines, "string") == [
        [text for text, _ in record] for record in records
    ]
