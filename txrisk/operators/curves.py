"""Exact ranking and classification metrics: AUC, precision, recall, F1 and the best threshold.

Inputs have a ``fraud_probability`` and a ``tx_fraud`` label of 0 or 1. A row is flagged when its
probability is at least the threshold. Rows are unweighted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from txrisk.operators.balance import salted_join
from txrisk.operators.running import with_running_totals
from txrisk.schema import LABEL, PROBABILITY
from txrisk.workspace import materialize

# Avoids division by zero in F1 when precision and recall are both 0.
F1_EPSILON = 1e-8

METRIC_COLUMNS = ("fraud_precision", "fraud_recall", "f1")


def with_precision_recall_f1(counts: DataFrame) -> DataFrame:
    """Add precision, recall and F1 from ``tp``, ``fp`` and ``n_fraud``, treating 0/0 as 0."""
    precision = "tp / greatest(tp + fp, 1)"
    recall = "tp / greatest(n_fraud, 1)"
    return counts.selectExpr(
        "*",
        f"{precision} AS fraud_precision",
        f"{recall} AS fraud_recall",
        f"2 * ({precision}) * ({recall}) / ({precision} + {recall} + {F1_EPSILON}D) AS f1",
    )


def confusion_at_threshold(
    scored: DataFrame, threshold: float | Column, group_cols: Sequence[str]
) -> DataFrame:
    """Return per-group class counts, confusion matrix, precision, recall and F1 at a threshold."""
    counts = (
        scored.withColumn("flagged", F.col(PROBABILITY) >= threshold)
        .groupBy(*group_cols)
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr(f"count_if({LABEL} = 1) AS n_fraud"),
            F.expr(f"count_if({LABEL} = 1 AND flagged) AS tp"),
            F.expr(f"count_if({LABEL} = 0 AND flagged) AS fp"),
        )
    )
    return with_precision_recall_f1(
        counts.selectExpr("*", "n_fraud - tp AS fn", "n_rows - n_fraud - fp AS tn")
    )


def log_loss() -> Column:
    """Aggregate scored rows to their mean log loss, clipping the likelihood to keep it finite."""
    likelihood = f"if({LABEL} = 1, {PROBABILITY}, 1 - {PROBABILITY})"
    return F.expr(f"avg(-ln(greatest({likelihood}, 1e-15)))")


def score_counts(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count ``frauds`` and ``legit`` rows per group and distinct score, aliased as ``threshold``."""
    return scored.groupBy(*group_cols, F.col(PROBABILITY).alias("threshold")).agg(
        F.expr(f"count_if({LABEL} = 1) AS frauds"),
        F.expr(f"count_if({LABEL} = 0) AS legit"),
    )


def threshold_curve(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return per-group metrics using each distinct score as the threshold."""
    totals = with_running_totals(
        score_counts(scored, group_cols),
        group_cols,
        ["-threshold"],
        ["frauds", "legit"],
    )
    return with_precision_recall_f1(
        totals.selectExpr(
            *group_cols,
            "threshold",
            "frauds",
            "legit",
            "frauds_total + legit_total AS n_rows",
            "frauds_total AS n_fraud",
            "frauds_so_far AS tp",
            "legit_so_far AS fp",
        )
    )


def area_under_curve() -> Column:
    """Aggregate a curve to ROC AUC, the fraction of (fraud, legitimate) pairs ranked correctly.

    Ties count as half. The result is null if either class is absent.
    """
    return F.expr(
        "try_divide(sum(legit * (tp - frauds / 2)), double(sum(frauds)) * sum(legit))"
    )


def roc_auc(
    scored: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate each group's curve to ``n_rows``, ``n_fraud``, ``roc_auc`` and ``extra_aggs``."""
    return (
        threshold_curve(scored, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(frauds + legit) AS n_rows"),
            F.expr("sum(frauds) AS n_fraud"),
            area_under_curve().alias("roc_auc"),
            *extra_aggs,
        )
    )


def auc_and_confusion_counts(
    scored: DataFrame, threshold: float | Column, group_cols: Sequence[str]
) -> DataFrame:
    """Return the ``roc_auc`` columns plus ``tp`` and ``fp`` at a threshold, in a single scan.

    The threshold may depend on ``group_cols``. Both counts are null where the threshold is null.
    """
    flagged = (F.col("threshold") >= threshold).cast("int")
    true_positives = F.sum(flagged * F.col("frauds")).alias("tp")
    return roc_auc(
        scored, group_cols, true_positives, F.sum(flagged * F.col("legit")).alias("fp")
    )


def select_best_f1(curve: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Select the row with the highest ``f1`` per group, breaking ties by lowest ``threshold``."""
    value_cols_sql = ", ".join(
        column for column in curve.columns if column not in group_cols
    )
    best_expr = F.expr(
        f"max_by(struct({value_cols_sql}), struct(f1, -threshold)) AS best"
    )
    best_rows = curve.groupBy(*group_cols).agg(best_expr).select(*group_cols, "best.*")
    return best_rows.withColumnRenamed("threshold", "decision_threshold")


def choose_threshold(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Choose the score that maximizes F1 as each group's ``decision_threshold``."""
    return select_best_f1(
        threshold_curve(scored, group_cols).drop("frauds", "legit"), group_cols
    )


def choose_global_threshold(scored: DataFrame) -> Row | None:
    """Collect the ``choose_threshold`` result for the whole dataset, or None if it is empty."""
    best_rows = choose_threshold(
        scored.withColumn("whole", F.lit(True)), ["whole"]
    ).collect()
    return best_rows[0] if best_rows else None


def leave_fold_out_thresholds(scored: DataFrame, key: str) -> DataFrame:
    """Evaluate each ``fold_no`` of a key at the threshold chosen on that key's other folds.

    Each score count is replicated for every fold of its key, as either held-out or tuning data.
    A single running total then covers both sets at every candidate threshold.
    """
    counts = materialize(score_counts(scored, [key, "fold_no"]))
    folds_per_key = counts.groupBy(key).agg(
        F.collect_set("fold_no").alias("folds"), F.count("*").alias("n_scores")
    )
    multi_fold_keys = materialize(folds_per_key.filter("size(folds) > 1"))
    group_cols = [key, "left_out"]
    fold_counts = (
        salted_join(counts, multi_fold_keys, key, "n_scores", "threshold")
        .withColumn("left_out", F.explode("folds"))
        .groupBy(*group_cols, "threshold")
        .agg(
            F.expr("sum(if(fold_no = left_out, 0, frauds)) AS frauds"),
            F.expr("sum(if(fold_no = left_out, 0, legit)) AS legit"),
            F.expr("sum(if(fold_no = left_out, frauds, 0)) AS own_frauds"),
            F.expr("sum(if(fold_no = left_out, legit, 0)) AS own_legit"),
        )
    )
    count_cols = ["frauds", "legit", "own_frauds", "own_legit"]
    candidates = (
        with_running_totals(fold_counts, group_cols, ["-threshold"], count_cols)
        .filter("frauds + legit > 0")
        .selectExpr(
            *group_cols,
            "threshold",
            "frauds_total AS n_fraud",
            "frauds_so_far AS tp",
            "legit_so_far AS fp",
            "struct(own_frauds_total + own_legit_total AS n_rows, own_frauds_total AS n_fraud, "
            "own_frauds_so_far AS tp, own_legit_so_far AS fp) AS own",
        )
    )
    best_rows = select_best_f1(
        with_precision_recall_f1(candidates).select(
            *group_cols, "threshold", "f1", "own"
        ),
        group_cols,
    )
    return with_precision_recall_f1(
        best_rows.selectExpr(key, "left_out AS fold_no", "decision_threshold", "own.*")
    )
