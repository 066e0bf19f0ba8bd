"""Tests for time-based splits and stratified sampling."""

from collections import Counter
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.samples import make_transactions_df, make_transactions
from tests.support import add_rows, assert_same_rows, load_rows, run_sql
from txrisk.functions.features import is_labelled
from txrisk.operators import stratify
from txrisk.operators.splits import rank_by_time, split_sizes, time_split
from txrisk.plans import datasets, datasets_sql

class_sizes = st.fixed_dictionaries(
    {0: st.integers(0, 10**13), 1: st.integers(0, 10**13)}
)


@pytest.mark.parametrize(
    ("n_rows", "ratio", "n_train", "n_ci"),
    [
        (0, 0.2, 0, 0),
        (4, 0.2, 4, 0),
        (14, 0.2, 12, 1),
        (100, 0.29, 72, 7),
        (5, 1.0, 0, 0),
    ],
)
@pytest.mark.parametrize("time", [datetime(2024, 1, 1), None])
def test_time_split_breaks_ties_by_row_index(spark, n_rows, ratio, n_train, n_ci, time):
    df = make_transactions_df(
        spark, [{"row_index": n, "tx_datetime": time} for n in range(n_rows)]
    )
    split = time_split(df, ratio)
    assert_same_rows(
        df.select("row_index", split.side, split.in_ci),
        [(n, "train" if n < n_train else "drift", n < n_ci) for n in range(n_rows)],
    )


def test_time_split_matches_rank_by_time(spark):
    df = make_transactions_df(spark, make_transactions(700))
    split = time_split(df)
    ranked_df = rank_by_time(df).select("row_index", "data_split", "in_ci")
    assert_same_rows(
        df.select("row_index", split.side, split.in_ci), ranked_df.collect()
    )


def test_time_split_supports_elapsed_seconds_column(spark):
    input_rows = [
        {"row_index": n, "tx_time_seconds": -n if n else None} for n in range(10)
    ]
    split = time_split(
        make_transactions_df(spark, input_rows), time_column="tx_time_seconds"
    )
    assert sorted(row.row_index for row in split.drift.collect()) == [0, 1]


def test_invalid_arguments_raise_value_error(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        split_sizes(10, 1.2)
    with pytest.raises(ValueError, match="timestamp"):
        time_split(make_transactions_df(spark, []), time_column="tx_amount")
    with pytest.raises(ValueError, match="0 or 1"):
        stratify.draw_sample(make_transactions_df(spark, [{"row_index": 1}]))


def test_approx_split_cutoff_is_within_tolerance(spark, tables, tmp_path):
    result = datasets.approx_split_by_time(spark, tables, str(tmp_path)).first()
    times = [row["tx_datetime"] for row in load_rows(tables, "card_transactions")]
    non_null_times = sorted(filter(None, times))
    target = len(times) - len(times) // 5
    tolerance = len(times) // 1000
    assert (
        result.cutoff_time
        in non_null_times[target - 1 - tolerance : target + tolerance]
    )
    assert result.n_train == sum(time <= result.cutoff_time for time in non_null_times)
    assert result.n_rows == result.n_train + result.n_drift == len(times)
    assert (
        spark.read.parquet(f"{tmp_path}/splits/data_split=drift").count()
        == result.n_drift
    )


@pytest.mark.parametrize(
    ("n_known", "expected"),
    [(0, (10, None, 0, 10)), (3, (10, datetime(2024, 1, 3), 3, 7))],
)
def test_approx_split_handles_mostly_null_timestamps(
    spark, tmp_path, n_known, expected
):
    times = [datetime(2024, 1, day + 1) if day < n_known else None for day in range(10)]
    add_rows(tmp_path, "card_transactions", [{"tx_datetime": time} for time in times])
    assert (
        tuple(datasets.approx_split_by_time(spark, str(tmp_path)).first()) == expected
    )


@given(class_sizes, st.floats(0, 1))
def test_class_quotas_are_proportional_and_sum_to_sample_size(sizes, fraction):
    total = sum(sizes.values())
    sample_size = int(total * fraction)
    quotas = stratify.allocate_class_quotas(sizes, sample_size)
    assert sum(quotas.values()) == sample_size
    assert all(
        abs(quotas[c] * total - sample_size * sizes[c]) * 2 <= total for c in sizes
    )


def test_quota_tie_break_prefers_legitimate_class():
    assert stratify.allocate_class_quotas({0: 5, 1: 5}, 1) == {0: 1, 1: 0}


@given(class_sizes, st.integers(2, 10))
def test_folds_differ_by_at_most_one_row(sizes, n_folds):
    folds = stratify.fold_sizes(sizes, n_folds)
    for labels in ([0], [1], [0, 1]):
        counts = [sum(fold[label] for label in labels) for fold in folds]
        assert sum(counts) == sum(sizes[label] for label in labels)
        assert max(counts) - min(counts) <= 1


@pytest.mark.parametrize("labels", [[], [1], [0, 0, 1], [0] * 12, [0] * 7 + [1] * 4])
def test_fold_counts_are_exact_for_small_and_single_class_inputs(spark, labels):
    df = make_transactions_df(
        spark, [{"row_index": n, "tx_fraud": y} for n, y in enumerate(labels)]
    )
    folds = stratify.draw_folds(df, 5)
    counts = Counter((row.fold_no, row.tx_fraud) for row in folds.rows.collect())
    assert [
        {label: counts[fold, label] for label in (0, 1)} for fold in range(5)
    ] == folds.groups
    assert counts.total() == len(labels)


def test_sample_depends_on_seed_not_partitioning(spark):
    labelled_df = make_transactions_df(spark, make_transactions(400)).where(
        is_labelled()
    )

    def draw_ids(df, seed):
        return {
            row.row_index
            for row in stratify.draw_sample(df, seed=seed).group(0).collect()
        }

    assert draw_ids(labelled_df, 42) == draw_ids(
        labelled_df.repartition(5).sort("tx_amount"), 42
    )
    assert draw_ids(labelled_df, 42) != draw_ids(labelled_df, 43)


def test_sample_holdout_and_folds_are_exact_uniform_and_independent(spark, tables):
    train = run_sql(tables, datasets_sql.WEIGHTED_FEATURE_VECTORS).to_pandas()
    sizes = train.tx_fraud.value_counts().to_dict()
    jobs = (
        datasets.stratified_sample,
        datasets.stratified_holdout,
        datasets.stratified_folds,
    )
    sample, holdout, folds = (
        job(spark, tables).toPandas().set_index("row_index").sort_index()
        for job in jobs
    )
    in_fit = holdout.holdout_side == "fit"
    for pdf, mask, tenths in ((sample, sample.in_sample, 1), (holdout, in_fit, 8)):
        quotas = stratify.allocate_class_quotas(sizes, len(train) * tenths // 10)
        assert list(pdf.index) == sorted(train.row_index)
        assert mask.groupby(pdf.tx_fraud).sum().to_dict() == quotas
        assert (pdf.class_quota == pdf.tx_fraud.map(quotas)).all()
        assert mask.iloc[: len(train) // 3].mean() == pytest.approx(
            tenths / 10, abs=0.015
        )
    fold_counts = folds.groupby(["fold_no", "tx_fraud"]).size().unstack()
    assert (fold_counts.max() - fold_counts.min()).max() <= 1
    assert (folds.class_rows == folds.tx_fraud.map(sizes)).all()
    assert in_fit[sample.in_sample].mean() == pytest.approx(0.8, abs=0.03)
    assert (folds.fold_no[sample.in_sample] == 0).mean() == pytest.approx(0.2, abs=0.03)
    assert (folds.fold_no[~in_fit] == 4).mean() == pytest.approx(0.2, abs=0.03)
