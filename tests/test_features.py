"""Tests for calendar features and timestamp truncation."""

from datetime import date, datetime

from tests.samples import make_transactions_df
from tests.support import assert_same_rows
from txrisk.functions.features import (
    feature_array,
    interval_start,
    month_start,
    week_start,
)
from txrisk.schema import FEATURE_COLUMNS

# This time does not exist in the session time zone, where DST skips from 02:00 to 03:00 that night.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 17, 999999)


def test_calendar_features(spark):
    expected = [
        (datetime(2024, 1, 1), 0, 1, 0, 1, 0),
        (datetime(2024, 1, 5, 23, 59, 59), 23, 5, 4, 1, 0),
        (datetime(2024, 1, 6), 0, 6, 5, 1, 1),
        (datetime(2024, 2, 29, 12), 12, 29, 3, 2, 0),
        (DST_GAP_TIMESTAMP, 2, 10, 6, 3, 1),
        (None, None, None, None, None, 0),
    ]
    df = make_transactions_df(spark, [{"tx_datetime": row[0]} for row in expected])
    assert_same_rows(df.select("tx_datetime", *FEATURE_COLUMNS[2:]), expected)


def test_only_non_finite_amounts_become_null(spark):
    amounts = [float("nan"), float("inf"), float("-inf"), None, 0.0, -5.0]
    df = make_transactions_df(spark, [{"tx_amount": amount} for amount in amounts])
    assert [row.tx_amount for row in df.collect()] == [
        None,
        None,
        None,
        None,
        0.0,
        -5.0,
    ]


def test_feature_array_preserves_order_and_nulls(spark):
    df = make_transactions_df(
        spark, [{"tx_datetime": DST_GAP_TIMESTAMP, "tx_time_seconds": 9}]
    )
    assert df.select(feature_array()).first()[0] == [
        None,
        9.0,
        2.0,
        10.0,
        6.0,
        3.0,
        1.0,
    ]


def test_timestamp_truncation_ignores_session_time_zone(spark):
    df = make_transactions_df(spark, [{"tx_datetime": DST_GAP_TIMESTAMP}]).selectExpr(
        "tx_datetime AS t"
    )
    period_starts = (
        week_start("t"),
        month_start("t"),
        interval_start("t", 3600),
        interval_start("t", 10),
    )
    assert tuple(df.select(*period_starts).first()) == (
        date(2024, 3, 4),
        date(2024, 3, 1),
        datetime(2024, 3, 10, 2),
        datetime(2024, 3, 10, 2, 30, 10),
    )
