"""Jobs that derive model features and split transactions into datasets for training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.features import feature_array
from txrisk.functions.literals import sql_value
from txrisk.operators import stratify
from txrisk.operators.splits import approx_cutoff, rank_by_time
from txrisk.plans.inputs import split_transactions, training_rows, transactions
from txrisk.schema import FEATURE_COLUMNS, LABEL, ROW_KEY, TIME
from txrisk.sources.tables import publish_table, read_table
from txrisk.workspace import unique_folder_path


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row key, seven model features and label of each transaction.

    Other columns are dropped so that IDs and the fraud scenario cannot leak into a model.
    """
    return transactions(spark, data_dir).select(ROW_KEY, *FEATURE_COLUMNS, LABEL)


def split_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank transactions by timestamp and assign them to the train, drift and CI splits."""
    return rank_by_time(transactions(spark, data_dir).select(ROW_KEY, TIME)).drop(TIME)


def approx_split_by_time(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split at a cutoff time that puts roughly the latest 20% of rows in the drift split.

    Rows with equal timestamps stay in the same split, and null timestamps go to the drift split.
    Writes the ``splits`` table, partitioned by ``data_split``. Returns the cutoff and the exact
    row count of each split.
    """
    output_dir = output_dir or unique_folder_path(spark, "approx_split_by_time")
    transactions_df = read_table(spark, data_dir, "card_transactions")
    cutoff = F.expr(sql_value(approx_cutoff(transactions_df))).cast("timestamp_ntz")
    data_split = F.when(F.col(TIME) <= cutoff, "train").otherwise("drift")
    published_df = publish_table(
        transactions_df.withColumn("data_split", data_split),
        output_dir,
        "splits",
        "data_split",
    )
    return published_df.agg(
        F.expr("count(*) AS n_rows"),
        cutoff.alias("cutoff_time"),
        F.expr("count_if(data_split = 'train') AS n_train"),
        F.expr("count_if(data_split = 'drift') AS n_drift"),
    )


def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each split's row count, class counts and the fraud weight that balances it."""
    split = split_transactions(spark, data_dir)
    split_conditions = {
        "train": split.in_train,
        "drift": ~split.in_train,
        "ci": split.in_ci,
    }
    counts_sql = ", ".join(
        f"struct('{name}' AS data_split, count_if({name}) AS n_rows, "
        f"count_if({name} AND {LABEL} = 1) AS n_fraud, count_if({name} AND {LABEL} = 0) AS n_legit)"
        for name in split_conditions
    )
    return (
        split.rows.withColumns(split_conditions)
        .selectExpr(f"array({counts_sql}) AS splits")
        .select(F.inline("splits"))
        .selectExpr(
            "*",
            "n_rows - n_fraud - n_legit AS n_unlabelled",
            "try_divide(n_legit, n_fraud) AS fraud_weight",
        )
    )


def weighted_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled training rows as feature vectors with class-balancing weights."""
    train_df = training_rows(spark, data_dir)
    class_weights = {0: 1.0, 1: stratify.fraud_weight(stratify.count_classes(train_df))}
    return train_df.select(
        ROW_KEY,
        feature_array().alias("features"),
        LABEL,
        stratify.value_by_class(class_weights).alias("row_weight"),
    )


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a deterministic, exactly stratified 10% sample of the labelled training rows."""
    sample = stratify.draw_sample(training_rows(spark, data_dir))
    quota = (
        stratify.value_by_class(sample.groups[0]).cast("bigint").alias("class_quota")
    )
    return sample.rows.select(
        ROW_KEY, LABEL, quota, F.expr("group_no = 0 AS in_sample")
    )


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled training rows 80/20 into fit and test sets, stratified by label."""
    holdout = stratify.draw_holdout(training_rows(spark, data_dir))
    quota = (
        stratify.value_by_class(holdout.groups[0]).cast("bigint").alias("class_quota")
    )
    holdout_side = F.expr("if(group_no = 0, 'fit', 'test') AS holdout_side")
    return holdout.rows.select(ROW_KEY, LABEL, quota, holdout_side)


def stratified_folds(spark: SparkSession, data_dir: str, n_folds: int = 5) -> DataFrame:
    """Assign the labelled training rows to stratified cross-validation folds."""
    folds = stratify.draw_folds(training_rows(spark, data_dir), n_folds)
    class_size = (
        stratify.value_by_class(folds.class_sizes).cast("bigint").alias("class_rows")
    )
    return folds.rows.select(ROW_KEY, LABEL, class_size, "fold_no")
