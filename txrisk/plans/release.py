"""End-to-end release pipeline that skips completed stages on restart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.features import with_features
from txrisk.operators import scoring
from txrisk.operators.balance import repartition_small_scan
from txrisk.operators.splits import time_split
from txrisk.plans.deployed import export_latest_model
from txrisk.plans.drift import drift_report, store_baseline
from txrisk.plans.training import BOOSTED, Recipe, fit_and_record
from txrisk.schema import LABEL, PROBABILITY, ROW_KEY, TRANSACTION_SCHEMA
from txrisk.sources import artifacts, baselines, files, registry
from txrisk.sources.tables import publish_table, read_table
from txrisk.workspace import unique_folder_path


def train_release_and_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split, profile, train, register and export, then score and monitor the drift split.

    Returns the drift split's responses, which are null if there were too few rows to train.
    """
    output_dir = output_dir or unique_folder_path(spark, "train_release_and_score")
    return run_release(
        read_table(spark, data_dir, "card_transactions"), output_dir, BOOSTED
    )


def run_release(
    transactions_df: DataFrame, output_dir: str, recipe: Recipe
) -> DataFrame:
    """Run each stage whose output is missing from ``output_dir`` and return the ``scores`` table.

    Outputs are published atomically, so any that exists is complete. Stages share data only
    through files: the drift split is scored with the exported model, as in a serving job.
    """
    spark = transactions_df.sparkSession
    tracking_dir = f"{output_dir}/tracking"
    export_subdir = f"export/{recipe.registered_as}"

    def is_pending(output_name: str) -> bool:
        return not files.exists(spark, f"{output_dir}/{output_name}")

    def read_split(name: str) -> DataFrame:
        df = spark.read.schema(TRANSACTION_SCHEMA).parquet(
            f"{output_dir}/splits/{name}"
        )
        return with_features(df)

    if is_pending("splits"):
        with files.publishing(spark, output_dir, "splits") as staging_dir:
            for name, split_df in time_split(transactions_df).by_name().items():
                split_df.write.parquet(f"{staging_dir}/{name}")
    train_df = read_split("train")
    drift_df = read_split("drift")

    if is_pending(baselines.BASELINE_FILE):
        store_baseline(train_df, output_dir)

    if is_pending("training"):
        outcome = fit_and_record(train_df, tracking_dir, recipe)
        publish_table(outcome.as_frame(spark), output_dir, "training")
    trained, run_id = (
        spark.read.parquet(f"{output_dir}/training").select("trained", "run_id").first()
    )

    if trained and not artifacts.is_saved(spark, f"{output_dir}/{export_subdir}"):
        # Safe to retry: the run id comes from the stored outcome, and registration is idempotent.
        registry.register_saved(spark, tracking_dir, run_id, recipe.registered_as)
        export_latest_model(spark, tracking_dir, f"{output_dir}/export")

    if is_pending("scores"):
        if trained:
            release = artifacts.load_release(spark, f"{output_dir}/{export_subdir}")
            scored_df = scoring.with_response(
                repartition_small_scan(drift_df, ROW_KEY), release
            )
        else:
            unscored_df = drift_df.withColumn(PROBABILITY, F.lit(None).cast("double"))
            scored_df = scoring.with_decision(unscored_df, None)
        publish_table(
            scored_df.select(ROW_KEY, LABEL, *scoring.RESPONSE_COLUMNS),
            output_dir,
            "scores",
        )

    if is_pending("feature_drift"):
        baseline = baselines.load_baseline(
            spark, f"{output_dir}/{baselines.BASELINE_FILE}"
        )
        publish_table(drift_report(drift_df, baseline), output_dir, "feature_drift")

    return spark.read.parquet(f"{output_dir}/scores")
