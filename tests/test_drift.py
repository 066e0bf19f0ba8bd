"""Tests for histograms, the population stability index (PSI), count windows and baseline files."""

import json
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.samples import (
    START,
    make_amounts_df,
    make_transactions_df,
    make_transactions,
)
from tests.support import add_rows, assert_same_rows, numpy_psi
from txrisk.operators import drift
from txrisk.operators.drift import CountWindow, Histogram
from txrisk.plans.drift import read_baselines, store_baseline
from txrisk.schema import FEATURES
from txrisk.sources import baselines
from txrisk.sources.tables import read_table, create_local_dataframe

EDGES = [0, 10, 20, 30, 40]
UNIFORM_COUNTS = [25, 25, 25, 25]


@pytest.mark.parametrize(
    ("expected_counts", "values", "counts", "index"),
    [
        (UNIFORM_COUNTS, [5, 15, 25, 35], [1, 1, 1, 1], 0),
        (UNIFORM_COUNTS, [0, 10, 20, 40], [1, 1, 1, 1], 0),
        (UNIFORM_COUNTS, [5, 5, 5, 15], [3, 1, 0, 0], 6.763914909),
        (UNIFORM_COUNTS, [-1, 5, 15, 41], [1, 1, 0, 0], 6.214610098),
        (UNIFORM_COUNTS, [math.nan, 5, 15, None], [1, 1, 0, 0], 6.214610098),
        (UNIFORM_COUNTS, [50, 60, 70], [0, 0, 0, 0], 12.429220197),
        (UNIFORM_COUNTS, [], [0, 0, 0, 0], 12.429220197),
        ([50, 0, 30, 20], [5, 15, 25, 35], [1, 1, 1, 1], 3.300864516),
    ],
)
def test_psi_matches_known_values(spark, expected_counts, values, counts, index):
    baseline = {"TX_AMOUNT": Histogram(EDGES, expected_counts)}
    (row,) = drift.compare_with_baseline(
        make_amounts_df(spark, values), baseline
    ).collect()
    assert row.counts == counts
    assert row.psi == pytest.approx(index, rel=1e-9, abs=0)
    assert (
        row.n_rows
        == sum(counts) + row.n_null + row.n_below + row.n_above
        == len(values)
    )


@pytest.mark.parametrize("edges", [[0, 0, 1, 2], [0, 1, 1, 2], [0, 1, 2, 2], [1, 1]])
def test_histogram_with_duplicate_edges_matches_numpy(spark, edges):
    values = [-1, 0, 0.5, 1, 1, 1.5, 2, 3]
    histogram = drift.compute_histograms(
        make_amounts_df(spark, values), {"TX_AMOUNT": edges}
    ).first()
    assert histogram.counts == np.histogram(values, edges)[0].tolist()


def test_psi_is_zero_against_own_baseline(spark):
    df = make_transactions_df(spark, make_transactions(300)).dropna(
        subset=[name.lower() for name in FEATURES]
    )
    drift_df = drift.compare_with_baseline(df, drift.fit_baseline(df))
    assert dict(drift_df.select("feature", "psi").collect()) == dict.fromkeys(
        FEATURES, 0.0
    )


def test_baseline_widens_constant_feature_range_and_skips_all_null_features(spark):
    ((feature, histogram),) = drift.fit_baseline(
        make_amounts_df(spark, [3, 3, None])
    ).items()
    assert (feature, histogram.edges[0], histogram.edges[-1]) == ("TX_AMOUNT", 2.5, 3.5)
    assert histogram.counts == [0, 0, 0, 0, 0, 2, 0, 0, 0, 0]


@pytest.mark.parametrize(
    "window",
    [CountWindow(), CountWindow(7, 3), CountWindow(4, 9), CountWindow(5, 1)],
    ids=str,
)
def test_count_window_psi_matches_sliding_buffer(spark, window):
    rng = random.Random(3)
    values = [rng.choice([None, *range(-5, 50)]) for _ in range(35)]
    buffers = {
        end: values[:end][-window.size :] for end in range(window.step, 36, window.step)
    }
    df = make_amounts_df(spark, values).withColumn("id", -F.col("position"))
    assert_same_rows(
        drift.window_psi(
            df, {"TX_AMOUNT": Histogram(EDGES, UNIFORM_COUNTS)}, "id", window=window
        ),
        [
            (
                end,
                "TX_AMOUNT",
                -end,
                len(buffer),
                numpy_psi(UNIFORM_COUNTS, EDGES, buffer),
            )
            for end, buffer in buffers.items()
            if len(buffer) >= 3
        ],
    )


def test_drift_per_key_requires_baseline_and_three_current_rows(spark):
    amounts_by_key = {
        1: ([5, 5, None], [5, None, 9]),
        2: ([1, 2], [1, 2]),
        3: ([None], [1, 2, 3]),
        None: ([1, 2], [1, 2, 3]),
    }
    rows = [
        (key, value, True)
        for key, (baseline, _) in amounts_by_key.items()
        for value in baseline
    ]
    rows += [
        (key, value, False)
        for key, (_, current) in amounts_by_key.items()
        for value in current
    ]
    df = create_local_dataframe(spark, rows, "key int, amount double, early boolean")
    expected_psi = numpy_psi(*np.histogram([5, 5]), [5, None, 9])
    result_df = drift.drift_per_key(df, "key", "amount", F.col("early"))
    assert_same_rows(result_df, [(1, 2, 5.0, 5.0, 3, expected_psi)])


def test_store_baseline_round_trips_and_overwrites(spark, tmp_path):
    df = make_transactions_df(spark, make_transactions(300))
    path = store_baseline(df, str(tmp_path))
    assert baselines.load_baseline(spark, path) == drift.fit_baseline(df)
    store_baseline(make_amounts_df(spark, [4.0]), str(tmp_path))
    stored_baseline = json.loads((tmp_path / "baseline.json").read_text())
    assert list(stored_baseline) == ["TX_AMOUNT"]
    assert list(stored_baseline["TX_AMOUNT"]) == [
        "mean",
        "std",
        "quantiles",
        "counts",
        "bins",
    ]


@pytest.mark.parametrize(
    ("counts", "bins", "usable"),
    [
        ("[1, 2.0]", "[0, 0, 1]", True),
        ("[1, 2]", "[0, 1]", False),
        ("[0, 0]", "[0, 1, 2]", False),
        ("[3, -1]", "[0, 1, 2]", False),
        ("[1.5, 1]", "[0, 1, 2]", False),
        ("[true, 1]", "[0, 1, 2]", False),
        ('["1", 1]', "[0, 1, 2]", False),
        ("[1, 1]", "[0, 2, 1]", False),
        ("[1, 1]", "[0, null, 1]", False),
        ("[1, 1]", "[0, 1, 1e999]", False),
        ("[]", "[0]", False),
        ("7", "null", False),
    ],
)
def test_load_baseline_keeps_only_valid_histograms(
    spark, tmp_path, counts, bins, usable
):
    text = f'{{"TX_HOUR": {{"counts": {counts}, "bins": {bins}}}}}'
    (tmp_path / "baseline.json").write_text(text)
    assert (
        "TX_HOUR" in baselines.load_baseline(spark, f"{tmp_path}/baseline.json")
    ) is usable


def test_read_baselines_handles_malformed_and_incomplete_files(spark, tmp_path):
    # The malformed files are synthetic examples created for this test.
    malformed = ['{"a": {"mean": 1', '{"a": {}} {}', "[{}]", '{"a": {"mean": NaN}}', ""]
    parseable = [
        "{}",
        '{"a": {"mean": 1}, "a": {"mean": "2", "std": 3, "quantiles": [4]}, "b": 5}',
    ]
    texts = enumerate([*parseable, *malformed])
    baseline_rows = [
        {"baseline_id": n, "written_at": START, "json_text": text} for n, text in texts
    ]
    add_rows(tmp_path, "baseline_files", baseline_rows)
    assert_same_rows(
        read_baselines(spark, str(tmp_path), str(tmp_path)),
        [
            (1, "a", None, 3.0, 4.0, None, None, False, None, None, None, None),
            (1, "b", None, None, None, None, None, False, None, None, None, None),
        ],
    )
    quarantined_rows = spark.read.parquet(f"{tmp_path}/unreadable_baselines").collect()
    assert sorted(row.json_text for row in quarantined_rows) == sorted(malformed)
    assert (
        baselines.load_latest_baseline(
            read_table(spark, str(tmp_path), "baseline_files")
        )
        == {}
    )
