"""Build feature histograms and measure drift with the population stability index (PSI)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.features import feature_name
from txrisk.functions.literals import sql_array
from txrisk.functions.stability import bin_counts, bin_index, psi, shares
from txrisk.operators.balance import salted_join
from txrisk.operators.profile import (
    equal_frequency_bin_edges,
    feature_value_counts,
    summarize_counts,
)
from txrisk.schema import FEATURE_COLUMNS, FEATURES
from txrisk.sources.tables import create_local_dataframe
from txrisk.workspace import materialize

N_BINS = 10
# Minimum sample size for reporting PSI; fewer rows cannot describe a distribution.
MIN_PSI_ROWS = 3


@dataclass(frozen=True)
class Histogram:
    """A feature histogram with ``k`` bin counts and ``k + 1`` bin edges."""

    edges: Sequence[float]
    counts: Sequence[int]

    @property
    def shares(self) -> list[float]:
        """The fraction of the total count in each bin."""
        total = sum(self.counts)
        return [count / total for count in self.counts]


Edges = Mapping[str, Sequence[float]]
Baseline = Mapping[str, Histogram]


@dataclass(frozen=True)
class CountWindow:
    """A window of ``size`` rows that slides by ``step`` and requires at least ``min_rows``."""

    size: int = 20
    step: int = 10
    min_rows: int = MIN_PSI_ROWS

    def __post_init__(self):
        if self.size < 1 or self.step < 1:
            raise ValueError("a window's size and step must be positive")


def equal_width_edges(low: float, high: float, n_bins: int = N_BINS) -> list[float]:
    """Return equal-width bin edges, padding a zero-width range by 0.5 on each side."""
    if low == high:
        low, high = low - 0.5, high + 0.5
    width = (high - low) / n_bins
    return [low + i * width for i in range(n_bins)] + [high]


def fit_equal_width_edges(df: DataFrame, n_bins: int = N_BINS) -> Edges:
    """Compute equal-width bin edges for each feature with non-null values."""
    min_max_exprs = (
        f"array(double(min({c})), double(max({c})))" for c in FEATURE_COLUMNS
    )
    return {
        feature: equal_width_edges(low, high, n_bins)
        for feature, (low, high) in zip(FEATURES, df.selectExpr(*min_max_exprs).first())
        if low is not None
    }


def fit_quantile_edges(df: DataFrame, n_bins: int = N_BINS) -> Edges:
    """Compute equal-frequency bin edges for each feature with non-null values."""
    return dict(
        equal_frequency_bin_edges(
            feature_value_counts(df), ["feature"], n_bins
        ).collect()
    )


def compute_histograms(
    df: DataFrame, edges: Edges, group_cols: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Return ``n_rows``, bin ``counts``, and null and out-of-range counts per group and feature.

    ``extra_aggs`` are appended to the result. With ``group_cols``, streaming input is supported;
    without them, every feature gets a row even if the input is empty.
    """
    bin_cols = [f"{feature}_bin" for feature in edges]
    bin_exprs = (
        f"{bin_index(f.lower(), bin_edges)} AS {f}_bin"
        for f, bin_edges in edges.items()
    )
    binned_df = df.selectExpr("*", *bin_exprs, "1L AS count")
    if not (extra_aggs or df.isStreaming):
        # Most rows share their bin combination with many others, so pre-aggregating is
        # several times faster than exploding every row by feature.
        binned_df = binned_df.groupBy(*group_cols, *bin_cols).count()
    if not group_cols:
        zero_count_df = create_local_dataframe(df.sparkSession, [(0,)], "count bigint")
        binned_df = binned_df.unionByName(zero_count_df, allowMissingColumns=True)
    bins_per_feature = [len(bin_edges) - 1 for bin_edges in edges.values()]
    n_bins_sql = sql_array(bins_per_feature, "int") + "[feature_no]"
    counts_sql = bin_counts("bin_no", max(bins_per_feature, default=1), "count")
    unpivot_sql = (
        f"posexplode(array({', '.join(bin_cols)})::array<int>) AS (feature_no, bin_no)"
    )
    return (
        binned_df.selectExpr("*", unpivot_sql)
        .groupBy(*group_cols, "feature_no")
        .agg(
            feature_name("feature_no", list(edges)),
            F.expr("sum(count) AS n_rows"),
            F.expr("sum(if(bin_no IS NULL, count, 0)) AS n_null"),
            F.expr("sum(if(bin_no < 0, count, 0)) AS n_below"),
            F.expr(f"sum(if(bin_no = {n_bins_sql}, count, 0)) AS n_above"),
            F.expr(f"slice({counts_sql}, 1, {n_bins_sql}) AS counts"),
            *extra_aggs,
        )
        .drop("feature_no")
    )


def fit_baseline(df: DataFrame, edges: Edges | None = None) -> Baseline:
    """Build baseline histograms using ``edges``, or equal-width bins fitted to the data."""
    edges = fit_equal_width_edges(df) if edges is None else edges
    counts = dict(compute_histograms(df, edges).select("feature", "counts").collect())
    return {
        f: Histogram(edges[f], counts[f]) for f in FEATURES if any(counts.get(f, ()))
    }


def baseline_to_df(spark: SparkSession, baseline: Baseline) -> DataFrame:
    """Convert a baseline to a DataFrame with one row per feature."""
    return create_local_dataframe(
        spark,
        [(feature, h.edges, h.counts, h.shares) for feature, h in baseline.items()],
        "feature string, edges array<double>, baseline_counts array<bigint>, "
        "expected_shares array<double>",
    )


def compare_with_baseline(
    df: DataFrame,
    baseline: Baseline,
    group_cols: Sequence[str] = (),
    *extra_aggs: Column,
) -> DataFrame:
    """Return histogram counts, baseline columns and ``psi`` per group and baseline feature.

    Null and out-of-range values count toward ``n_rows`` but not toward any bin, so they raise PSI.
    """
    baseline_df = baseline_to_df(df.sparkSession, baseline)
    actual_df = compute_histograms(
        df, {f: h.edges for f, h in baseline.items()}, group_cols, *extra_aggs
    )
    return (
        actual_df.join(F.broadcast(baseline_df), "feature")
        .selectExpr("*", f"{shares('counts', 'n_rows')} AS actual_shares")
        .selectExpr("*", f"{psi('actual_shares', 'expected_shares')} AS psi")
    )


def window_psi(
    numbered_df: DataFrame,
    baseline: Baseline,
    id_col: str,
    group_cols: Sequence[str] = (),
    window: CountWindow = CountWindow(),
) -> DataFrame:
    """Compute PSI over count-based sliding windows, using each row's ``position`` in its group.

    Rows are exploded into the few windows that contain them, so windows become grouping keys and
    a long feed is distributed across all tasks. Each window reports the ``id_col`` of its last
    row, and is dropped if that row is missing or its ID is null.
    """
    size, step = window.size, window.step
    first_end_sql = f"(position + {step - 1}) div {step} * {step}"
    window_ends_sql = ", ".join(
        f"{first_end_sql} + {offset}" for offset in range(0, size, step)
    )
    exploded_df = numbered_df.selectExpr(
        "*", f"explode(array({window_ends_sql})) AS window_end"
    )
    last_row_id = F.expr(f"max(if(position = window_end, {id_col}, NULL)) AS {id_col}")
    psi_df = compare_with_baseline(
        exploded_df.filter(f"window_end < position + {size}"),
        baseline,
        [*group_cols, "window_end"],
        last_row_id,
    )
    closed_windows_df = psi_df.filter(
        f"{id_col} IS NOT NULL AND n_rows >= {window.min_rows}"
    )
    return closed_windows_df.select(
        *group_cols, "window_end", "feature", id_col, "n_rows", "psi"
    )


def drift_per_key(
    df: DataFrame, key_col: str, value_col: str, in_baseline: Column
) -> DataFrame:
    """Fit an equal-width baseline of ``value_col`` per key and compute PSI on its remaining rows.

    There is one baseline per key, so baselines stay in a DataFrame and are never broadcast. Rows
    are pre-aggregated to counts per key and value. Returns the baseline's ``n_values``, ``mean``
    and ``p50``, plus ``n_rows`` and ``psi``, for keys with a baseline and enough rows to compare.
    """
    counts_df = materialize(
        df.filter(F.col(key_col).isNotNull())
        .groupBy(key_col, F.col(value_col).cast("double").alias("value"))
        .agg(
            F.count_if(in_baseline).alias("n"),
            F.count_if(~in_baseline).alias("n_later"),
        )
    )
    count_aggs = F.sum("n_later").alias("n_rows"), F.count("*").alias("size")
    baselines_df = materialize(
        summarize_counts(counts_df, [key_col], *count_aggs)
        .filter(f"n_values > 0 AND n_rows >= {MIN_PSI_ROWS}")
        .selectExpr(
            *(key_col, "size", "n_values", "mean", "p50", "n_rows"),
            "min_value - if(min_value = max_value, 0.5D, 0D) AS low",
            "max_value + if(min_value = max_value, 0.5D, 0D) AS high",
        )
    )
    edge_exprs = [
        *(f"low + {i} * ((high - low) / {N_BINS})" for i in range(N_BINS)),
        "high",
    ]
    actual_shares = shares(bin_counts("bin_no", N_BINS, "n_later"), "n_rows")
    expected_shares = shares(bin_counts("bin_no", N_BINS, "n"), "n_values")
    return (
        salted_join(counts_df, baselines_df, key_col, "size", "value")
        .selectExpr("*", f"{bin_index('value', edge_exprs)} AS bin_no")
        .groupBy(key_col, "n_values", "mean", "p50", "n_rows")
        .agg(F.expr(f"{psi(actual_shares, expected_shares)} AS psi"))
    )
