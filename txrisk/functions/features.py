"""Expressions for the seven transaction features and the time buckets used in reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.parsing import finite_or_null
from txrisk.schema import FEATURE_COLUMNS, FEATURES, LABEL, TIME


def with_features(transactions_df: DataFrame) -> DataFrame:
    """Add the five calendar features and replace non-finite amounts with null.

    Timestamps are timezone-naive, so the session time zone has no effect. Monday is day 0 of the
    week. A null timestamp yields null calendar features, except ``tx_is_weekend``, which is 0.
    """
    feature_exprs = {
        "tx_amount": finite_or_null("tx_amount"),
        "tx_hour": f"hour({TIME})",
        "tx_day": f"dayofmonth({TIME})",
        "tx_dayofweek": f"weekday({TIME})",
        "tx_month": f"month({TIME})",
        "tx_is_weekend": f"if(weekday({TIME}) >= 5, 1, 0)",
    }
    return transactions_df.withColumns(
        {name: F.expr(sql) for name, sql in feature_exprs.items()}
    )


def feature_array() -> Column:
    """Return the features as an array of doubles in model order, preserving nulls."""
    return F.expr(
        f"array({', '.join(f'double({column})' for column in FEATURE_COLUMNS)})"
    )


def feature_name(index_col: str, features: Sequence[str] = FEATURES) -> Column:
    """Look up a feature's name by the zero-based index in ``index_col``."""
    return F.expr(f"split('{' '.join(features)}', ' ')[{index_col}] AS feature")


def is_labelled() -> Column:
    """Return whether a transaction is labelled as fraud (1) or legitimate (0)."""
    return F.expr(f"{LABEL} IN (0, 1)")


def week_start(time_col: str) -> Column:
    """Return the date of the Monday on or before a timestamp."""
    return F.expr(f"date_sub(date({time_col}), weekday({time_col}))")


def month_start(time_col: str) -> Column:
    """Return the first day of a timestamp's month."""
    return F.expr(f"trunc(date({time_col}), 'month')")


def interval_start(time_col: str, seconds: int) -> Column:
    """Truncate a timestamp to a multiple of ``seconds`` since midnight.

    Unlike ``date_trunc``, this never converts through the session time zone.
    """
    elapsed = f"hour({time_col}) * 3600 + minute({time_col}) * 60 + second({time_col})"
    midnight = f"CAST(date({time_col}) AS timestamp_ntz)"
    return F.expr(
        f"{midnight} + (({elapsed}) div {seconds}) * INTERVAL {seconds} SECONDS"
    )
