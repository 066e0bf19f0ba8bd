"""Batch jobs over the scoring request log. All of them treat retries as separate requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.features import interval_start
from txrisk.functions.literals import sql_array, sql_value
from txrisk.operators import scoring
from txrisk.operators.running import with_running_totals
from txrisk.operators.scoring import RESPONSE_COLUMNS
from txrisk.operators.validation import valid_requests, validate
from txrisk.plans.inputs import request_log
from txrisk.schema import FEATURE_COLUMNS, PROBABILITY
from txrisk.sources import registry
from txrisk.sources.ranges import RangePartitionedTable
from txrisk.sources.tables import (
    publish_with_quarantine,
    read_table,
    create_local_dataframe,
)
from txrisk.workspace import unique_folder_path, materialize_sequentially, scratch_scope

# How often monitoring polls the running totals of a serving process.
SNAPSHOT_SECONDS = 10

# Values that no real timestamp could produce. They pass validation, which has no range checks.
IMPLAUSIBLE_CONDITIONS = {
    "hour_out_of_range": "tx_hour NOT BETWEEN 0 AND 23",
    "day_out_of_range": "tx_day NOT BETWEEN 1 AND 31",
    "weekday_out_of_range": "tx_dayofweek NOT BETWEEN 0 AND 6",
    "month_out_of_range": "tx_month NOT BETWEEN 1 AND 12",
    "weekend_contradicts_weekday": "tx_is_weekend != if(tx_dayofweek IN (5, 6), 1, 0)",
    "negative_elapsed_time": "tx_time_seconds < 0",
}

AUDIT_SCHEMA = (
    "request_id bigint, version_no int, fraud_probability double, fraud_prediction int, "
    "decision_threshold double"
)
CHANGES_SCHEMA = (
    "request_date date, n_requests bigint, n_both bigint, n_current_only bigint, "
    "n_previous_only bigint, n_neither bigint, mean_abs_change double"
)


def validate_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every request against the seven-field schema and return its coerced values.

    All are written to the ``requests`` table. Quarantined rows keep their raw body and errors.
    """
    output_dir = output_dir or unique_folder_path(spark, "validate_requests")
    validated_df = validate(request_log(spark, data_dir))
    published_df = publish_with_quarantine(
        validated_df, F.col("is_valid"), output_dir, "requests"
    )
    return published_df.select("request_id", "is_valid", *FEATURE_COLUMNS)


def request_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation errors by day, field and reason to help identify broken clients."""
    return (
        validate(request_log(spark, data_dir))
        .selectExpr("*", "date(received_at) AS request_date", "inline_outer(errors)")
        .filter("reason IS NOT NULL")
        .groupBy("request_date", "field_name", "reason")
        .agg(
            F.count("*").alias("n_requests"),
            F.count_distinct("instance_id").alias("n_instances"),
            F.min("request_id").alias("first_request_id"),
        )
    )


def implausible_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid requests with impossible calendar values, by day and problem.

    Clients derive these values themselves. A client that numbers weekdays differently, for
    example, passes validation but is scored on inputs never seen in training.
    """
    checks_sql = ", ".join(
        f"if({condition}, '{problem}', NULL)"
        for problem, condition in IMPLAUSIBLE_CONDITIONS.items()
    )
    return (
        valid_requests(request_log(spark, data_dir))
        .selectExpr("*", f"explode(array({checks_sql})) AS problem")
        .filter("problem IS NOT NULL")
        .groupBy(F.expr("date(received_at) AS request_date"), "problem")
        .agg(
            F.count("*").alias("n_requests"),
            F.min("request_id").alias("first_request_id"),
        )
    )


def release_decision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily decision differences between the served model and the previous version.

    Returns an empty DataFrame unless both versions exist and have a threshold.
    """
    latest_versions = registry.latest_versions(
        read_table(spark, data_dir, "model_versions"), registry.MODEL_NAME, 2
    )
    versions = registry.with_thresholds(
        latest_versions, read_table(spark, data_dir, "run_params")
    )
    if len(versions) < 2 or any(version.threshold is None for version in versions):
        return create_local_dataframe(spark, [], CHANGES_SCHEMA)
    current, previous = versions
    requests_df = valid_requests(request_log(spark, data_dir))
    current_prob = F.expr("probabilities[0]")
    previous_prob = F.expr("probabilities[1]")
    return (
        scoring.with_probabilities(requests_df, [current.model, previous.model])
        .withColumns(
            {
                "flags": current_prob >= current.threshold,
                "flagged": previous_prob >= previous.threshold,
            }
        )
        .groupBy(F.expr("date(received_at) AS request_date"))
        .agg(
            F.expr("count(*) AS n_requests"),
            F.expr("count_if(flags AND flagged) AS n_both"),
            F.expr("count_if(flags AND NOT flagged) AS n_current_only"),
            F.expr("count_if(flagged AND NOT flags) AS n_previous_only"),
            F.expr("count_if(NOT flags AND NOT flagged) AS n_neither"),
            F.avg(F.abs(current_prob - previous_prob)).alias("mean_abs_change"),
        )
    )


def backfill_request_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill responses for audit, using the latest model version as of each request's arrival.

    Requests that predate the first version get nulls. Responses are upserted into the
    ``responses`` table, so a rerun writes only the id ranges with new or changed rows.
    """
    output_dir = output_dir or unique_folder_path(spark, "backfill_request_scores")
    versions_df = read_table(spark, data_dir, "model_versions")
    versions_df = versions_df.filter(F.col("model_name") == registry.MODEL_NAME)
    # Sort descending so coalesce picks the latest version as of the request, avoiding a join.
    version_rows = sorted(
        versions_df.selectExpr("version_no", "model_id", "created_at").collect()
    )[::-1]
    as_of_exprs = (
        f"if(received_at >= {sql_value(v.created_at)}, {v.model_id}L, NULL)"
        for v in version_rows
    )
    model_id = F.expr(f"coalesce({', '.join([*as_of_exprs, 'bigint(NULL)'])})")
    requests_df = request_log(spark, data_dir).withColumn("model_id", model_id)

    def score_version_batch(
        batch_index: int, versions: list[registry.ModelVersion]
    ) -> DataFrame:
        model_ids = sql_array((version.model_id for version in versions), "bigint")
        batch_df = requests_df.withColumn(
            "model_no", F.expr(f"nullif(array_position({model_ids}, model_id), 0) - 1")
        )
        # The first batch also includes requests that predate every version.
        batch_df = batch_df.filter(
            f"model_no IS NOT NULL OR model_id IS NULL AND {batch_index} = 0"
        )
        models = [version.model for version in versions]
        scored_df = scoring.with_selected_model_probability(
            valid_requests(batch_df), models, "model_no"
        )
        version_no = F.expr(
            sql_array((v.version_no for v in versions), "int") + "[model_no]"
        )
        threshold = F.expr(
            sql_array((v.threshold for v in versions), "double") + "[model_no]"
        )
        responses_df = scoring.with_decision(scored_df, threshold)
        return responses_df.select(
            "request_id", version_no.alias("version_no"), *RESPONSE_COLUMNS
        )

    batches = registry.iter_version_batches(
        versions_df, read_table(spark, data_dir, "run_params")
    )
    table = RangePartitionedTable(
        spark, f"{output_dir}/responses", AUDIT_SCHEMA, ["request_id"]
    )
    with scratch_scope():
        table.merge(
            materialize_sequentially(
                score_version_batch(*batch) for batch in enumerate(batches)
            )
        )
    return table.read()


def monitoring_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each serving process's running request count and probability sum every 10 seconds.

    A snapshot covers the valid requests received before it. Idle intervals produce no row.
    """
    model = registry.current_version(spark, data_dir).model
    window_start = interval_start("received_at", SNAPSHOT_SECONDS)
    window_end = window_start + F.expr(f"INTERVAL {SNAPSHOT_SECONDS} SECONDS")
    intervals_df = (
        scoring.with_probability(valid_requests(request_log(spark, data_dir)), model)
        .groupBy("instance_id", window_end.alias("snapshot_at"))
        .agg(F.count("*").alias("requests"), F.sum(PROBABILITY).alias("probability"))
    )
    sum_cols = ["requests", "probability"]
    return with_running_totals(
        intervals_df, ["instance_id"], ["snapshot_at"], sum_cols
    ).selectExpr(
        "instance_id",
        "snapshot_at",
        "requests AS new_requests",
        "requests_so_far AS request_count",
        "probability_so_far AS fraud_probability_sum",
    )
