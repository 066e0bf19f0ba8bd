"""Jobs that export, apply and monitor the models in the registry.

The served model is the highest unstaged version of ``fraud_trees``, with the threshold logged by
its training run. Jobs that need it fail if it is missing.
"""

from itertools import chain

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.functions.features import is_labelled, week_start
from txrisk.functions.literals import sql_array
from txrisk.functions.stability import bin_counts, bin_index, psi, shares
from txrisk.models.calibration import with_calibrated
from txrisk.models.explanation import explain
from txrisk.models.importance import TOP_FEATURES, permutation_importance
from txrisk.operators import curves, scoring
from txrisk.operators.balance import repartition_small_scan
from txrisk.operators.curves import METRIC_COLUMNS
from txrisk.operators.drift import MIN_PSI_ROWS, N_BINS
from txrisk.plans.inputs import split_transactions, transactions
from txrisk.schema import LABEL, PROBABILITY, ROW_KEY, TIME
from txrisk.sources import artifacts, baselines, registry
from txrisk.sources.tables import publish_table, read_table, create_local_dataframe
from txrisk.workspace import unique_folder_path, materialize, materialize_sequentially

TREE_COUNT_STEP = 10
PROBABILITY_BIN = bin_index(PROBABILITY, [i / N_BINS for i in range(N_BINS + 1)])


def export_latest_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each model's latest unstaged version and threshold to a directory named after it.

    A version whose run logged no valid threshold is reported but not exported, so any previous
    export remains in use.
    """
    output_dir = output_dir or unique_folder_path(spark, "export_latest_model")
    version_window = Window.partitionBy("model_name").orderBy(
        F.desc("version_no"), F.desc("model_id")
    )
    latest_versions_df = (
        read_table(spark, data_dir, "model_versions")
        .filter(registry.is_unstaged())
        .withColumn("age", F.row_number().over(version_window))
        .filter("age = 1")
        .drop("age")
    )
    run_params_df = read_table(spark, data_dir, "run_params")
    report_rows = []
    for version in chain.from_iterable(
        registry.iter_version_batches(latest_versions_df, run_params_df)
    ):
        name = version.model_name
        model = version.model
        threshold = version.threshold
        lineage = {
            key: getattr(version, key) for key in ("version_no", "model_id", "run_id")
        }
        if threshold is not None:
            artifacts.save_model(spark, output_dir, name, model, threshold, lineage)
        size_stats = len(model.trees), sum(map(len, model.trees))
        report_rows.append(
            (name, *lineage.values(), threshold, threshold is not None, *size_stats)
        )
    return create_local_dataframe(
        spark,
        report_rows,
        "model_name string, version_no int, model_id bigint, run_id bigint, "
        "decision_threshold double, exported boolean, n_trees bigint, n_nodes bigint",
    )


def score_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every transaction with the served model and overwrite the ``scores`` table."""
    output_dir = output_dir or unique_folder_path(spark, "score_transactions")
    scored_df = _score_with_current_release(transactions(spark, data_dir), data_dir)
    responses_df = scored_df.select(
        ROW_KEY, "transaction_id", *scoring.RESPONSE_COLUMNS
    )
    return publish_table(responses_df, output_dir, "scores")


def tree_split_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top features of every registered model version by split count."""
    rank_window = Window.partitionBy("model_id").orderBy(F.desc("n_splits"), "feature")
    return (
        read_table(spark, data_dir, "model_versions")
        .withColumn("feature", F.explode("tree_nodes.feature"))
        .filter("feature IS NOT NULL")
        .groupBy("model_id", "feature", "model_name", "version_no")
        .agg(F.count("*").alias("n_splits"))
        .withColumn("importance_rank", F.row_number().over(rank_window))
        .filter(F.col("importance_rank") <= TOP_FEATURES)
    )


def tree_permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the served model's features by permutation importance (AUC drop on the drift split).

    Split counts favour high-cardinality features, such as elapsed time, even if not predictive.
    """
    model = registry.current_version(spark, data_dir).model
    drift_df = split_transactions(spark, data_dir).drift
    return permutation_importance(drift_df.filter(is_labelled()), model)


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every registered version on the drift split, each at its own threshold.

    Versions are scored in batches that fit in memory, with one pass over the data per batch.
    For a version without a threshold, AUC is the only metric reported.
    """
    drift_df = _labelled_drift_rows(spark, data_dir)
    version_batches = registry.iter_version_batches(
        read_table(spark, data_dir, "model_versions"),
        read_table(spark, data_dir, "run_params"),
    )
    return materialize_sequentially(
        _evaluate_versions(drift_df, versions) for versions in version_batches
    )


def auc_by_tree_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the served model's AUC on the drift split after every tenth tree and the last."""
    model = registry.current_version(spark, data_dir).model
    tree_counts = [
        *range(TREE_COUNT_STEP, len(model.trees), TREE_COUNT_STEP),
        len(model.trees),
    ]
    scored_df = scoring.with_staged_probabilities(
        _labelled_drift_rows(spark, data_dir), model, tree_counts
    )
    auc_df = curves.roc_auc(
        scoring.explode_probabilities(scored_df, LABEL), ["model_no"]
    )
    stages_df = create_local_dataframe(
        spark, enumerate(tree_counts), "model_no int, n_trees int"
    )
    stage_auc_df = stages_df.join(auc_df, "model_no", "left").fillna(
        0, ["n_rows", "n_fraud"]
    )
    return stage_auc_df.drop("model_no")


def weekly_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the served model's weekly AUC, precision and recall to show when to retrain."""
    release = registry.current_release(spark, data_dir)
    labelled_df = transactions(spark, data_dir).filter(
        is_labelled() & F.col(TIME).isNotNull()
    )
    scored_df = scoring.with_probability(
        repartition_small_scan(labelled_df, ROW_KEY), release.model
    )
    weekly_df = scored_df.withColumn("week_start", week_start(TIME))
    return curves.with_precision_recall_f1(
        curves.auc_and_confusion_counts(weekly_df, release.threshold, ["week_start"])
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly PSI of the served model's probabilities against the training split.

    This needs no labels, so it can detect drift before a week's fraud labels are available.
    """
    split = split_transactions(spark, data_dir)
    # Materialize so that rows are scored only once for both the baseline and the weekly metrics.
    bin_stats_df = materialize(
        _score_with_current_release(split.rows, data_dir)
        .groupBy(
            week_start(TIME).alias("week_start"),
            split.in_train.alias("in_train"),
            F.expr(f"{PROBABILITY_BIN} AS bin_no"),
        )
        .agg(
            F.count("*").alias("n"),
            F.sum("fraud_prediction").alias("flagged"),
            F.sum(PROBABILITY).alias("probability_sum"),
        )
    )
    bin_shares = shares(bin_counts("bin_no", N_BINS, "n"), "sum(n)")
    expected_shares = sql_array(
        bin_stats_df.filter("in_train").selectExpr(bin_shares).first()[0], "double"
    )
    return (
        bin_stats_df.filter("week_start IS NOT NULL")
        .groupBy("week_start")
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(flagged) AS n_flagged"),
            F.expr("sum(probability_sum) / sum(n) AS mean_probability"),
            F.expr(psi(bin_shares, expected_shares)).alias("psi"),
        )
        .filter(F.col("n_rows") >= MIN_PSI_ROWS)
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the served model's probabilities with the observed fraud rate in ten bins per split.

    Class weighting during training inflates probabilities, and therefore the probability sum shown
    in monitoring. This measures that bias and whether it has changed since training.
    """
    split = split_transactions(spark, data_dir)
    return (
        _score_with_current_release(split.rows.filter(is_labelled()), data_dir)
        .groupBy(split.side.alias("data_split"), F.expr(f"{PROBABILITY_BIN} AS bin_no"))
        .agg(
            F.count("*").alias("n_rows"),
            F.sum(LABEL).alias("n_fraud"),
            F.avg(PROBABILITY).alias("mean_probability"),
            F.avg(LABEL).alias("fraud_rate"),
        )
    )


def recall_by_fraud_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the served model's recall and missed fraud amount per split and fraud scenario.

    A null scenario is reported as -1.
    """
    split = split_transactions(spark, data_dir)
    scenario = F.expr("coalesce(tx_fraud_scenario, -1) AS tx_fraud_scenario")
    return (
        _score_with_current_release(split.rows.filter(F.col(LABEL) == 1), data_dir)
        .groupBy(split.side.alias("data_split"), scenario)
        .agg(
            F.expr("count(*) AS n_fraud"),
            F.expr("sum(fraud_prediction) AS n_caught"),
            F.expr("avg(fraud_prediction) AS fraud_recall"),
            F.expr(f"avg({PROBABILITY}) AS mean_probability"),
            F.expr(
                "coalesce(sum(if(fraud_prediction = 0, tx_amount, 0D)), 0D) AS missed_amount"
            ),
        )
    )


def retune_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a new threshold on the training split and compare it with the deployed threshold.

    Both are evaluated on the drift split, whose labels are not used to select either.
    """
    release = registry.current_release(spark, data_dir)
    split = split_transactions(spark, data_dir)
    train_df, drift_df = (
        scoring.with_probability(
            repartition_small_scan(df.filter(is_labelled()), ROW_KEY), release.model
        )
        for df in (split.train, split.drift)
    )
    thresholds = {"deployed": release.threshold}
    if best := curves.choose_global_threshold(train_df):
        thresholds["retuned"] = best.decision_threshold
    group_columns = ["threshold_source", "decision_threshold"]
    threshold_map = F.create_map(
        *(F.lit(item) for entry in thresholds.items() for item in entry)
    )
    exploded_df = drift_df.select(
        LABEL, PROBABILITY, F.explode(threshold_map).alias(*group_columns)
    )
    return (
        create_local_dataframe(
            spark,
            thresholds.items(),
            "threshold_source string, decision_threshold double",
        )
        .join(
            curves.confusion_at_threshold(
                exploded_df, F.col("decision_threshold"), group_columns
            ),
            group_columns,
            "left",
        )
        .fillna(0)
        .drop("fn", "tn")
    )


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature contributions to each transaction's margin, and the top contributor.

    Contributions are exact Shapley values relative to a reference transaction built from the
    latest baseline's medians. They sum to the transaction's margin minus the reference margin.
    """
    model = registry.current_version(spark, data_dir).model
    baseline_medians = baselines.load_latest_medians(
        read_table(spark, data_dir, "baseline_files")
    )
    return explain(
        repartition_small_scan(transactions(spark, data_dir), ROW_KEY),
        model,
        baseline_medians,
        ROW_KEY,
    )


def calibrate_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the served model's probabilities on the drift split to observed fraud rates.

    Class weights inflate the raw probabilities. Calibration is fitted on the training split only.
    """
    probability = scoring.probability_column(
        spark, registry.current_version(spark, data_dir).model
    )
    split = split_transactions(spark, data_dir)
    train_df, drift_df = (
        repartition_small_scan(df, ROW_KEY).select(
            ROW_KEY, LABEL, probability.alias(PROBABILITY)
        )
        for df in (split.train.filter(is_labelled()), split.drift)
    )
    return with_calibrated(drift_df, train_df)


def _evaluate_versions(
    labelled_df: DataFrame, versions: list[registry.ModelVersion]
) -> DataFrame:
    versions_df = create_local_dataframe(
        labelled_df.sparkSession,
        [
            (i, v.model_id, v.model_name, v.version_no, v.threshold)
            for i, v in enumerate(versions)
        ],
        "model_no int, model_id bigint, model_name string, version_no int, "
        "decision_threshold double",
    )
    models = [version.model for version in versions]
    scored_df = scoring.with_probabilities(labelled_df, models)
    threshold = F.expr(
        sql_array((v.threshold for v in versions), "double") + "[model_no]"
    )
    model_scores_df = scoring.explode_probabilities(scored_df, LABEL)
    auc_and_counts_df = curves.auc_and_confusion_counts(
        model_scores_df, threshold, ["model_no"]
    )
    metrics_df = curves.with_precision_recall_f1(
        versions_df.join(auc_and_counts_df, "model_no", "left").fillna(
            0, ["n_rows", "n_fraud", "tp", "fp"]
        )
    )
    return metrics_df.selectExpr(
        *("model_id", "model_name", "version_no", "n_rows", "n_fraud", "roc_auc"),
        "decision_threshold",
        *(
            f"if(decision_threshold IS NULL, NULL, {c}) AS {c}"
            for c in ("tp", "fp", *METRIC_COLUMNS)
        ),
    )


def _score_with_current_release(rows: DataFrame, data_dir: str) -> DataFrame:
    release = registry.current_release(rows.sparkSession, data_dir)
    return scoring.with_response(repartition_small_scan(rows, ROW_KEY), release)


def _labelled_drift_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        split_transactions(spark, data_dir).drift.filter(is_labelled()), ROW_KEY
    )
