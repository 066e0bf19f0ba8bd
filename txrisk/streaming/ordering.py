"""Process incoming request files in request id order, in batches of bounded size.

A file stream orders files by modification time, which is unrelated to the ids they contain, so the
stream is only used for file discovery. The new requests are split into id ranges, and each range is
read from the files that overlap it. Range boundaries are persisted first, so a restart resumes with
the same batches and skips completed ones.

Ordering only covers requests that have already arrived. A late request is ordered after any higher
ids that were already processed.
"""

import json
import math
from collections.abc import Callable, Sequence
from itertools import pairwise
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.sources import files
from txrisk.streaming.runner import BatchHandler, run_stream
from txrisk.workspace import scratch_scope

LOWEST_ID, HIGHEST_ID = -(2**63), 2**63 - 1


def run_in_id_order(
    request_stream: DataFrame,
    read_files: Callable[[Sequence[str]], DataFrame],
    handle: BatchHandler,
    output_dir: str,
    files_per_batch: int,
    every: str | None = None,
) -> None:
    """Call ``handle`` with batches numbered from 0, each about ``files_per_batch`` files in size.

    ``request_stream`` is a file stream with no batch size limit, and ``read_files`` reads a subset
    of its files in the same way. Requests with a null id come first.
    """
    spark = request_stream.sparkSession
    plan_dir = f"{output_dir}/feed"
    sort_key = F.coalesce("request_id", F.lit(LOWEST_ID))

    def load_plan(epoch_id: int) -> dict:
        return json.loads(files.read_text(spark, f"{plan_dir}/arrival-{epoch_id}.json"))

    def dispatch_batches(incoming_df: DataFrame, epoch_id: int) -> None:
        # Safe to collect: one row per new file, and Spark's file source already holds that list.
        file_ranges = (
            incoming_df.groupBy("path").agg(F.min("place"), F.max("place")).collect()
        )
        if not files.exists(spark, f"{plan_dir}/arrival-{epoch_id}.json"):
            boundaries = _batch_boundaries(
                incoming_df, math.ceil(len(file_ranges) / files_per_batch)
            )
            first_batch = load_plan(epoch_id - 1)["next_batch"] if epoch_id else 0
            plan = {
                "first_batch": first_batch,
                "next_batch": first_batch + len(boundaries) + 1,
                "cuts": boundaries,
            }
            with files.publishing(
                spark, plan_dir, f"arrival-{epoch_id}.json"
            ) as staging_path:
                files.write_file(spark, staging_path, json.dumps(plan))
        plan = load_plan(epoch_id)
        batch_ranges = pairwise([LOWEST_ID, *plan["cuts"], HIGHEST_ID + 1])
        for batch_id, (start, end) in enumerate(batch_ranges, plan["first_batch"]):
            if not files.exists(
                spark, done_marker := f"{plan_dir}/batch-{batch_id}.done"
            ):
                paths = [
                    unquote(uri)
                    for uri, min_id, max_id in file_ranges
                    if min_id < end and max_id >= start
                ]
                with scratch_scope():
                    handle(
                        read_files(paths).filter(sort_key.between(start, end - 1)),
                        batch_id,
                    )
                files.write_file(spark, done_marker, "")

    file_keys_df = request_stream.select(
        request_stream.metadataColumn("_metadata").file_path, sort_key
    )
    run_stream(file_keys_df.toDF("path", "place"), dispatch_batches, output_dir, every)


def _batch_boundaries(incoming_df: DataFrame, n_batches: int) -> list[int]:
    """Return the starting request id of each batch after the first."""
    if n_batches < 2:
        return []
    quantiles = [i / n_batches for i in range(1, n_batches)]
    (boundaries,) = incoming_df.agg(
        F.percentile_approx("place", quantiles, 100 * n_batches)
    ).first()
    return sorted(set(boundaries) - {LOWEST_ID})
