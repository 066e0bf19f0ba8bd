"""Calibrate model probabilities to observed fraud rates using isotonic regression."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.schema import LABEL, PROBABILITY
from txrisk.workspace import ScratchTable

CALIBRATED = "calibrated_probability"


def with_calibrated(scored: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``calibrated_probability`` to ``scored``, fitted on the scores and labels in ``labelled``.

    The mapping is non-decreasing, linear between observed probabilities and constant outside their
    range. The result is null if ``labelled`` is empty. Labelled rows are pre-aggregated by
    probability so that frequent values do not cause skew. MLlib pools ranges of them in parallel.
    """
    rates = labelled.groupBy(PROBABILITY).agg(
        F.avg(LABEL).alias("rate"), F.count("*").alias("n")
    )
    regression = IsotonicRegression(
        featuresCol=PROBABILITY,
        labelCol="rate",
        weightCol="n",
        predictionCol=CALIBRATED,
    )
    with ScratchTable(rates) as materialized_rates:
        if materialized_rates.isEmpty():
            return scored.withColumn(CALIBRATED, F.lit(None).cast("double"))
        return regression.fit(materialized_rates).transform(scored)
