"""Exact and approximate feature statistics: mean, standard deviation and quantiles.

Spark's exact ``percentile`` buffers all values of a group in one task. To avoid that, rows are
pre-aggregated to counts per distinct value, and quantiles are derived from the cumulative counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.features import feature_array, feature_name
from txrisk.operators.running import with_running_totals
from txrisk.schema import FEATURE_COLUMNS, FEATURES

# Quantiles stored in a baseline.
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
SKETCH_ACCURACY = 4000


def feature_value_counts(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the row count ``n`` per group, ``feature`` and ``value``, including nulls."""
    return (
        df.select(
            *group_cols, F.posexplode(feature_array()).alias("feature_no", "value")
        )
        .groupBy(*group_cols, "feature_no", "value")
        .agg(F.count("*").alias("n"))
        .select(*group_cols, feature_name("feature_no"), "value", "n")
    )


def summarize_counts(
    counts_df: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute summary statistics per group from each distinct ``value`` and its count ``n``.

    Returns ``n_values``, ``n_null``, min, max, mean, sample standard deviation and linearly
    interpolated quantiles, followed by any ``extra_aggs``.
    """
    weighted_df = counts_df.withColumns(
        {"seen": F.expr("if(value IS NULL, 0, n)"), "mass": F.expr("value * n")}
    )
    min_sql = "min(if(seen > 0, value, NULL))"
    max_sql = "max(if(seen > 0, value, NULL))"
    sum_sq_sql = "sum(seen * pow(value - try_divide(mass_total, seen_total), 2))"
    stat_exprs = {
        "n_values": "sum(seen)",
        "n_null": "sum(n - seen)",
        "min_value": min_sql,
        "max_value": max_sql,
        "mean": f"if({min_sql} = {max_sql}, {min_sql}, try_divide(sum(mass), sum(seen)))",
        "std": _stddev_sql(
            "sum(seen)", min_sql, max_sql, f"sqrt({sum_sq_sql} / (sum(seen) - 1))"
        ),
        **{name: _quantile_sql(quantile) for name, quantile in QUANTILES.items()},
    }
    return (
        with_running_totals(weighted_df, group_cols, ["value"], ["seen", "mass"])
        .groupBy(*group_cols)
        .agg(
            *(F.expr(f"{sql} AS {name}") for name, sql in stat_exprs.items()),
            *extra_aggs,
        )
    )


def profile_features(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ``summarize_counts`` statistics per group and feature."""
    return summarize_counts(
        feature_value_counts(df, group_cols), [*group_cols, "feature"]
    )


def equal_frequency_bin_edges(
    counts_df: DataFrame, group_cols: Sequence[str], n_bins: int
) -> DataFrame:
    """Compute ``n_bins + 1`` equal-frequency bin ``edges`` per group.

    Edge ``i`` is the value at zero-based rank ``i * (m - 1) div n_bins`` of the group's ``m``
    values. Frequent values can produce duplicate edges.
    """
    cumulative_df = with_running_totals(
        counts_df.filter("value IS NOT NULL"), group_cols, ["value"], ["n"]
    )

    def count_edges_below(rank_sql: str) -> str:
        return (
            f"CASE WHEN {rank_sql} = 0 THEN 0 WHEN {rank_sql} = n_total THEN {n_bins + 1} "
            f"ELSE (({rank_sql}) * {n_bins} - 1) div (n_total - 1) + 1 END"
        )

    n_edges = F.expr(
        f"int({count_edges_below('n_so_far')} - {count_edges_below('n_so_far - n')})"
    )
    return (
        cumulative_df.select(
            *group_cols, F.explode(F.array_repeat("value", n_edges)).alias("edge")
        )
        .groupBy(*group_cols)
        .agg(F.sort_array(F.collect_list("edge")).alias("edges"))
    )


def approx_quantiles(df: DataFrame) -> DataFrame:
    """Estimate feature quantiles in one pass, with relative rank error ``1 / SKETCH_ACCURACY``."""
    quantiles_sql = ", ".join(f"{quantile}D" for quantile in QUANTILES.values())
    quantiles_df = _aggregate_per_feature(
        df,
        n_values="count({0})",
        quantiles=f"percentile_approx({{0}}, array({quantiles_sql}), {SKETCH_ACCURACY})",
    )
    quantile_exprs = (f"quantiles[{i}] AS {name}" for i, name in enumerate(QUANTILES))
    return quantiles_df.selectExpr("feature", "n_values", *quantile_exprs)


def feature_moments(df: DataFrame) -> DataFrame:
    """Compute counts, mean, standard deviation, min and max for each feature.

    Uses a single aggregation with constant-size state and supports streaming input.
    """
    return _aggregate_per_feature(
        df,
        n_values="count({0})",
        n_null="count(*) - count({0})",
        mean="avg({0})",
        std=_stddev_sql("count({0})", "min({0})", "max({0})", "stddev_samp({0})"),
        min_value="min({0})",
        max_value="max({0})",
    )


def _aggregate_per_feature(df: DataFrame, **templates: str) -> DataFrame:
    """Aggregate to one row per feature in one pass, substituting its column for ``{0}``."""
    structs = []
    for feature, column in zip(FEATURES, FEATURE_COLUMNS):
        fields = (
            f"{sql.format(f'double({column})')} AS {name}"
            for name, sql in templates.items()
        )
        structs.append(f"struct('{feature}' AS feature, {', '.join(fields)})")
    return df.selectExpr(f"array({', '.join(structs)}) AS entries").select(
        F.inline("entries")
    )


def _stddev_sql(n_sql: str, min_sql: str, max_sql: str, std_sql: str) -> str:
    """Build stddev SQL that returns exactly 0 for constant values despite floating-point error."""
    return f"CASE WHEN {n_sql} < 2 THEN NULL WHEN {min_sql} = {max_sql} THEN 0D ELSE {std_sql} END"


def _quantile_sql(quantile: float) -> str:
    rank = f"{quantile}D * (seen_total - 1)"
    lower, upper = (
        f"min(if(seen_so_far > {f}({rank}), value, NULL))" for f in ("floor", "ceil")
    )
    return f"if(sum(seen) > 0, {lower} + ({upper} - {lower}) * max({rank} - floor({rank})), NULL)"
