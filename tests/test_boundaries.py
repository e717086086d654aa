"""Boundary tests for the renewal, conversion and lookback windows, with hand-computed expected values."""

from datetime import date

from lapsewatch.plans import listening, memberships
from tests.support import assert_same_rows, rows_to_dicts, write_tables

PAYMENT_COLUMNS = (
    "msno transaction_date membership_expire_date actual_amount_paid is_cancel"
)

# Thirty days after 31 January 2024 is 1 March, and the table's latest transaction date is 2 March.
RENEWALS = rows_to_dicts(
    PAYMENT_COLUMNS,
    ("day 30", 20240101, 20240131, 149, 0),
    ("day 30", 20240301, 20240331, 149, 0),
    ("day 31", 20240101, 20240131, 149, 0),
    ("day 31", 20240302, 20240401, 149, 0),
    ("undecided", 20240102, 20240201, 149, 0),
)


def test_renewal_extends_membership_spell_on_day_30_but_not_day_31(spark, tmp_path):
    expected = [
        ("day 30", 1, date(2024, 1, 1), date(2024, 3, 31), 2, False),
        ("day 31", 1, date(2024, 1, 1), date(2024, 1, 31), 1, True),
        ("day 31", 2, date(2024, 3, 2), date(2024, 4, 1), 1, False),
        ("undecided", 1, date(2024, 1, 2), date(2024, 2, 1), 1, False),
    ]
    assert_same_rows(
        memberships.membership_spells(spark, write_tables(tmp_path, payments=RENEWALS)),
        expected,
    )


def test_renewal_on_day_31_is_labelled_as_churn(spark, tmp_path):
    january = date(2024, 1, 1), date(2024, 1, 31)
    expected = [
        ("day 30", *january, date(2024, 3, 1), 0),
        ("day 31", *january, None, 1),
    ]
    assert_same_rows(
        memberships.lapse_labels(spark, write_tables(tmp_path, payments=RENEWALS)),
        expected,
    )


def test_promo_conversion_window_spans_days_1_to_60(spark, tmp_path):
    payment_dates = {
        "day 0": 20240101,
        "day 1": 20240102,
        "day 60": 20240301,
        "day 61": 20240302,
    }
    rows = [
        (msno, day, None, price, 0)
        for msno in payment_dates
        for day, price in ((20240101, 0), (payment_dates[msno], 149))
    ]
    conversion_df = memberships.promo_conversion(
        spark, write_tables(tmp_path, payments=rows_to_dicts(PAYMENT_COLUMNS, *rows))
    )
    january = date(2024, 1, 1)
    assert_same_rows(
        conversion_df,
        [(january, False, 3, 2, 2 / 3, 30.5), (january, True, 1, 0, 0, None)],
    )


def test_cancellation_lookback_windows_end_on_days_14_and_28(spark, tmp_path):
    logs = [
        ("a", 20240130 - days_before, 2**bit)
        for bit, days_before in enumerate([0, 1, 14, 15, 28, 29])
    ]
    cancellations = rows_to_dicts(PAYMENT_COLUMNS, ("a", 20240130, None, 0, 1))
    data_dir = write_tables(
        tmp_path,
        payments=cancellations,
        user_logs=rows_to_dicts("msno date total_secs", *logs),
    )
    expected = ("a", date(2024, 1, 30), 2, 2, 2 + 4, 8 + 16, date(2024, 1, 29))
    assert_same_rows(memberships.usage_before_cancellation(spark, data_dir), [expected])


def test_rolling_windows_span_7_and_28_days_including_current_day(spark, tmp_path):
    logs = [
        ("a", 20240130 - days_before, 2**bit)
        for bit, days_before in enumerate([0, 6, 7, 27, 28])
    ]
    usage_df = listening.rolling_usage(
        spark,
        write_tables(tmp_path, user_logs=rows_to_dicts("msno date total_secs", *logs)),
    )
    assert_same_rows(
        usage_df.filter("log_date = '2024-01-30'"),
        [("a", date(2024, 1, 30), 1, 1 + 2, 1 + 2 + 4 + 8, 2, 4)],
    )
