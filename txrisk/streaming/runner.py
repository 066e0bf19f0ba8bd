"""Start a streaming query and await its termination."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from txrisk.workspace import scratch_scope

BatchHandler = Callable[[DataFrame, int], object]


def run_stream(
    stream: DataFrame,
    handle: BatchHandler,
    output_dir: str,
    every: str | None = None,
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> None:
    """Call ``handle`` on each micro-batch, resuming from the checkpoint under ``output_dir``.

    Returns once all available input is processed. If ``every`` is a trigger interval such as
    ``10 seconds``, the query runs until stopped. ``state_partitions`` overrides the session's
    shuffle partition count so that small state is not spread over too many state stores.
    """

    def handle_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handle(batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.foreachBatch(handle_with_cleanup)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger)
    )
    # A streaming query copies the session config when it starts.
    with _shuffle_partitions(stream.sparkSession, state_partitions):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _shuffle_partitions(spark: SparkSession, count: int | None) -> Iterator[None]:
    conf_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, count or original_value)
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)
