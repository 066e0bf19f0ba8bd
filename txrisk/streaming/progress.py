"""Track the live progress of training runs and their trials."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.functions.parsing import finite_or_null
from txrisk.operators.runs import current_metrics
from txrisk.sources.tables import FILES_PER_BATCH, read_table, stream_table
from txrisk.sources.tracking import CV_METRIC, FINISHED, RUNNING, progress_table
from txrisk.streaming.runner import run_stream
from txrisk.workspace import unique_folder_path, lookup_table, materialize

TRAINING_RUN = "coalesce(parent_run_id, run_id) AS training_run_id"
IS_TRIAL = "parent_run_id IS NOT NULL"
COUNTS = ("n_running", "n_finished", "n_broken")


def stream_run_progress(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Upsert each run's status and trial progress into the ``run_progress`` table.

    Returns every run start and end event, with the running, finished and failed trial counts and
    the best AUC as of that time. A late start event never reopens an ended run.
    """
    output_dir = output_dir or unique_folder_path(spark, "stream_run_progress")
    table = progress_table(spark, output_dir)

    def read_auc_metrics() -> DataFrame:
        return read_table(spark, data_dir, "run_metrics").filter(
            F.col("metric_name") == CV_METRIC
        )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # Training jobs also write batches to this table. Replaying a micro-batch is idempotent.
        table.upsert(
            _current_progress(materialize(batch_df), table.read(), read_auc_metrics())
        )

    has_ended = f"ended_at IS NOT NULL AND run_status != '{RUNNING}'"
    runs = stream_table(spark, data_dir, "training_runs", files_per_batch).withColumns(
        {
            "run_status": F.expr(f"if({has_ended}, run_status, '{RUNNING}')"),
            "ended_at": F.expr(f"if({has_ended}, ended_at, NULL)"),
        }
    )
    run_stream(runs, process_batch, output_dir, every)
    return progress_history(table.read().select(*runs.columns), read_auc_metrics())


def progress_history(runs: DataFrame, auc_metrics: DataFrame) -> DataFrame:
    """Compute a training run's point-in-time trial progress at each start and end event.

    The counts are running sums of deltas, and the best AUC is a running maximum. Only the rare
    values that a finished trial later supersedes are range-joined to events by validity interval.
    """
    runs = runs.selectExpr("*", TRAINING_RUN)
    trials = runs.filter(IS_TRIAL)
    events_sql = (
        f"stack(2, 'start', started_at, '{RUNNING}', 'end', ended_at, run_status)"
    )
    events = runs.selectExpr(
        "run_id",
        f"{events_sql} AS (event_kind, event_at, run_status)",
        "training_run_id",
    ).filter("event_at IS NOT NULL")
    # A trial whose end time precedes its start time never counts as running.
    clamped_end = "if(ended_at < started_at, started_at, ended_at)"
    deltas_sql = (
        f"stack(3, started_at, 1, 0, 0, {clamped_end}, -1, 0, 0, "
        f"ended_at, 0, int(run_status = '{FINISHED}'), int(run_status != '{FINISHED}'))"
    )
    deltas = trials.selectExpr(
        "training_run_id", f"{deltas_sql} AS (event_at, {', '.join(COUNTS)})"
    )
    auc_intervals = _metric_validity_intervals(
        trials.filter(F.col("run_status") == FINISHED), auc_metrics
    )
    final_aucs = auc_intervals.filter("until IS NULL").selectExpr(
        "of_run AS training_run_id", "since AS event_at", "value AS lasting"
    )
    valid_at_event = F.expr(
        "of_run = training_run_id AND since <= event_at AND event_at < until"
    )
    events_with_auc = (
        events.join(auc_intervals.filter("since < until"), valid_at_event, "left")
        .groupBy(*events.columns)
        .agg(F.max("value").alias("passing"))
    )
    cumulative_window = Window.partitionBy("training_run_id").orderBy("event_at")
    return (
        events_with_auc.unionByName(
            deltas.filter("event_at IS NOT NULL"), allowMissingColumns=True
        )
        .unionByName(final_aucs, allowMissingColumns=True)
        .select(
            *events.columns,
            *(
                F.coalesce(F.sum(c).over(cumulative_window), F.lit(0)).alias(c)
                for c in COUNTS
            ),
            F.greatest("passing", F.max("lasting").over(cumulative_window)).alias(
                "best_cv_auc"
            ),
        )
        .filter("event_kind IS NOT NULL")
    )


def _metric_validity_intervals(
    finished_trials: DataFrame, auc_metrics: DataFrame
) -> DataFrame:
    """Return finished trials' AUC values with their validity intervals ``[since, until)``."""
    next_logged_at = F.lead("logged_at").over(
        Window.partitionBy("run_id").orderBy("logged_at")
    )
    return (
        auc_metrics.filter(f"{finite_or_null('metric_value')} IS NOT NULL")
        .groupBy("run_id", "logged_at")
        .agg(F.max("metric_value").alias("value"))
        .withColumn("until", next_logged_at)
        .join(finished_trials, "run_id")
        .selectExpr(
            "training_run_id AS of_run",
            "greatest(logged_at, ended_at) AS since",
            "until",
            "value",
        )
    )


def _current_progress(
    incoming_df: DataFrame, existing_df: DataFrame, auc_metrics: DataFrame
) -> DataFrame:
    """Return updated progress rows for all runs that share a training run with an incoming row."""
    affected_ids = lookup_table(incoming_df.selectExpr(TRAINING_RUN).distinct())
    related_runs = existing_df.selectExpr(*incoming_df.columns, TRAINING_RUN).join(
        affected_ids, "training_run_id"
    )
    dedup_window = Window.partitionBy("run_id").orderBy(
        F.desc("ended_at"), "run_status"
    )
    run_window = Window.partitionBy("training_run_id")
    is_finished = F.expr(f"{IS_TRIAL} AND run_status = '{FINISHED}'")
    is_running = F.expr(f"{IS_TRIAL} AND ended_at IS NULL")
    is_failed = F.expr(IS_TRIAL) & ~is_finished & ~is_running
    counts = (
        F.count_if(cond).over(run_window)
        for cond in (is_running, is_finished, is_failed)
    )
    best_auc = F.max(F.when(is_finished, F.col("metric_value"))).over(run_window)
    return (
        related_runs.unionByName(incoming_df.selectExpr("*", TRAINING_RUN))
        .withColumn("age", F.row_number().over(dedup_window))
        .filter("age = 1")
        .join(current_metrics(auc_metrics), "run_id", "left")
        .withColumns(dict(zip(COUNTS, counts)))
        .withColumn("best_cv_auc", best_auc)
    )
