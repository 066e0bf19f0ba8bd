"""Jobs that evaluate and track past training runs from their logs.

Jobs on ``run_predictions`` deduplicate rows and drop those without a label or a finite score.
Unless they group by fold, they pool all rows of a run.
"""

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import curves, runs, sketches
from txrisk.operators.curves import METRIC_COLUMNS
from txrisk.plans.inputs import run_logs
from txrisk.sources.ranges import RangePartitionedTable
from txrisk.sources.tables import read_table, schema_ddl
from txrisk.workspace import unique_folder_path

# The decision threshold that the scoring service was first shipped with.
SHIPPED_THRESHOLD = 0.6500568389892578


def roc_auc_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC for each run and fold. Final test rows are reported as fold -1."""
    return curves.roc_auc(
        _read_held_out_scores(spark, data_dir).fillna(-1, "fold_no"),
        ["run_id", "fold_no"],
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's AUC to within 0.003 without sorting its scores."""
    return sketches.estimate_auc(_read_held_out_scores(spark, data_dir), "run_id")


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's precision, recall and F1 at every distinct score."""
    curve_df = curves.threshold_curve(
        _read_held_out_scores(spark, data_dir), ["run_id"]
    )
    return curve_df.select(
        "run_id", "threshold", "n_fraud", "tp", "fp", *METRIC_COLUMNS
    )


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the threshold that maximises F1 for each run, taking the lowest on a tie."""
    best_df = curves.choose_threshold(
        _read_held_out_scores(spark, data_dir), ["run_id"]
    )
    return best_df.select(
        "run_id", "decision_threshold", "n_fraud", "tp", "fp", *METRIC_COLUMNS
    )


def approx_best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a threshold with near-optimal F1 for each run, without sorting its scores."""
    best_df = sketches.estimate_best_threshold(
        _read_held_out_scores(spark, data_dir), "run_id"
    )
    return best_df.select(
        "run_id", "n_rows", "n_fraud", "decision_threshold", "tp", "fp", *METRIC_COLUMNS
    )


def metrics_at_threshold(
    spark: SparkSession, data_dir: str, threshold: float = SHIPPED_THRESHOLD
) -> DataFrame:
    """Compute each run's confusion matrix, precision, recall and F1 at the given threshold."""
    confusion_df = curves.confusion_at_threshold(
        _read_held_out_scores(spark, data_dir), threshold, ["run_id"]
    )
    return confusion_df.select(
        "run_id", "n_fraud", "tp", "fp", "fn", "tn", *METRIC_COLUMNS
    )


def cross_validated_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each fold at the threshold selected on the run's other folds.

    This avoids the optimistic bias of measuring F1 on the rows used to select the threshold.
    """
    fold_scores_df = _read_held_out_scores(spark, data_dir).filter(
        "fold_no IS NOT NULL"
    )
    return curves.leave_fold_out_thresholds(fold_scores_df, "run_id")


def rank_trials_by_cv_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the trials of each training run by the mean AUC of their held-out scores."""
    runs_df = read_table(spark, data_dir, "training_runs")
    return runs.ranked_trials(_read_held_out_scores(spark, data_dir), runs_df)


def best_logged_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each training run's best finished trial in the logs, with hyperparameters to refit."""
    return runs.best_trials(*run_logs(spark, data_dir))


def upsert_run_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert run logs into the ``records`` table, which has one current record per run.

    The sibling tables ``runs``, ``params`` and ``metrics`` hold every run's full entries. Log
    batches may overlap and arrive out of order: an older metric never overwrites a newer one, an
    ended run never reverts to running, and entries may arrive before their run does.
    Only the run id ranges affected by a batch are read and recomputed.
    """
    output_dir = output_dir or unique_folder_path(spark, "upsert_run_records")

    def open_table(
        name: str, df: DataFrame, keys: list[str], *version_cols: str
    ) -> RangePartitionedTable:
        return RangePartitionedTable(
            spark, f"{output_dir}/{name}", schema_ddl(df), keys, version_cols
        )

    runs_df, raw_params_df, raw_metrics_df = run_logs(spark, data_dir)
    params_df = runs.distinct_params(raw_params_df)
    metrics_df = runs.current_metrics(raw_metrics_df)
    metric_version_cols = "logged_at", "metric_value"
    upserts = [
        (open_table("runs", runs_df, ["run_id"], "ended_at"), runs_df),
        (open_table("params", params_df, ["run_id", "param_name"]), params_df),
        (
            open_table(
                "metrics", metrics_df, ["run_id", "metric_name"], *metric_version_cols
            ),
            metrics_df,
        ),
    ]
    affected_ranges = set().union(*(table.merge(df) for table, df in upserts))
    updates_df = runs.run_records(
        *(table.read(affected_ranges) for table, _ in upserts)
    )
    records_table = open_table("records", updates_df, ["run_id"])
    records_table.merge(updates_df)
    return records_table.read()


def _read_held_out_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.held_out_scores(read_table(spark, data_dir, "run_predictions"))
