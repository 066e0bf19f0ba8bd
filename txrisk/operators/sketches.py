"""Approximate AUC and best-F1 thresholds, with bounded error even for clustered or tied scores.

Scores are aggregated to a bounded number of points per key before sorting.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.operators.curves import (
    area_under_curve,
    choose_threshold,
    select_best_f1,
    score_counts,
    with_precision_recall_f1,
)
from txrisk.schema import LABEL, PROBABILITY
from txrisk.workspace import lookup_table, materialize

GRID_POINTS = 512
SKETCH_ACCURACY = 2000
CELLS_PER_LOG_ODDS = 1024
F1_TOLERANCE = 0.005


def estimate_auc(scored_df: DataFrame, key_col: str) -> DataFrame:
    """Estimate ``roc_auc`` per key with error below 0.003, plus exact ``n_rows`` and ``n_fraud``.

    Each class is approximated by ``GRID_POINTS`` score quantiles. The AUC error per class is at
    most half a grid step plus the sketch error.
    """
    group_cols = [key_col, "n_rows", "n_fraud"]
    quantile_grids = F.array(_class_quantiles(0), _class_quantiles(1)).alias("grids")
    quantiles_df = (
        _aggregate_with_class_counts(scored_df, key_col, quantile_grids)
        .select(*group_cols, F.posexplode("grids").alias(LABEL, "grid"))
        .select(*group_cols, LABEL, F.explode("grid").alias(PROBABILITY))
    )
    curve_df = _with_cumulative_tp_fp(score_counts(quantiles_df, group_cols), key_col)
    return curve_df.groupBy(*group_cols).agg(area_under_curve().alias("roc_auc"))


def estimate_best_threshold(scored_df: DataFrame, key_col: str) -> DataFrame:
    """Return a threshold and its counts per key, with F1 within ``F1_TOLERANCE`` of the optimum.

    One aggregation counts the classes in fixed-width log-odds bins, and each bin's minimum score
    is a candidate threshold. F1 within a bin is bounded above by flagging all of its fraud rows
    and none of its legitimate rows. Only keys whose bound exceeds the selected F1 by more than
    the tolerance fall back to an exact search.
    """
    clipped = f"least(greatest({PROBABILITY}, 1e-15), 1 - 1e-15)"
    log_odds_bin = F.expr(
        f"floor({CELLS_PER_LOG_ODDS} * ln({clipped} / (1 - {clipped}))) AS cell"
    )
    bins_df = scored_df.groupBy(key_col, log_odds_bin).agg(
        F.min(PROBABILITY).alias("threshold"),
        (F.min(PROBABILITY) < F.max(PROBABILITY)).alias("divisible"),
        F.expr(f"count_if({LABEL} = 1) AS frauds"),
        F.expr(f"count_if({LABEL} = 0) AS legit"),
    )
    key_window = f"OVER (PARTITION BY {key_col})"
    curve_df = _with_cumulative_tp_fp(bins_df, key_col).selectExpr(
        "*",
        f"sum(frauds + legit) {key_window} AS n_rows",
        f"sum(frauds) {key_window} AS n_fraud",
    )
    f1_bound = f"max(2 * tp / greatest(tp + fp - if(divisible, legit, 0) + n_fraud, 1)) {key_window}"
    bounds_df = curve_df.withColumn("most", F.expr(f1_bound)).drop(
        "cell", "divisible", "frauds", "legit"
    )
    best_df = materialize(
        select_best_f1(with_precision_recall_f1(bounds_df), [key_col])
    )
    exceeds_tolerance = F.col("most") - F.col("f1") > F1_TOLERANCE
    if best_df.filter(exceeds_tolerance).isEmpty():
        return best_df.drop("most")
    fallback_df = scored_df.join(
        lookup_table(best_df.filter(exceeds_tolerance).select(key_col)),
        key_col,
        "left_semi",
    )
    return (
        best_df.filter(~exceeds_tolerance)
        .drop("most")
        .unionByName(choose_threshold(fallback_df, [key_col]))
    )


def _class_quantiles(label: int) -> Column:
    grid_sql = ", ".join(f"{(i + 0.5) / GRID_POINTS}D" for i in range(GRID_POINTS))
    scores_sql = f"if({LABEL} = {label}, {PROBABILITY}, NULL)"
    return F.expr(
        f"percentile_approx({scores_sql}, array({grid_sql}), {SKETCH_ACCURACY})"
    )


def _aggregate_with_class_counts(
    scored_df: DataFrame, key_col: str, sketch_agg: Column
) -> DataFrame:
    count_aggs = F.expr("count(*) AS n_rows"), F.expr(
        f"count_if({LABEL} = 1) AS n_fraud"
    )
    return scored_df.groupBy(key_col).agg(*count_aggs, sketch_agg)


def _with_cumulative_tp_fp(counts_df: DataFrame, key_col: str) -> DataFrame:
    window = Window.partitionBy(key_col).orderBy(F.desc("threshold"))
    return counts_df.withColumns(
        {"tp": F.sum("frauds").over(window), "fp": F.sum("legit").over(window)}
    )
