"""Count-based sliding windows over each serving instance's requests, across micro-batches.

Keyed streaming state would send all of an instance's requests to one task, and traffic may be
heavily skewed toward one instance. Instead, each micro-batch is numbered and windowed by the batch
operators, and only each instance's most recent requests are carried over in a state table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators.drift import Baseline, CountWindow, window_psi
from txrisk.operators.running import with_running_totals
from txrisk.schema import FEATURE_COLUMNS, VALUE_TYPES
from txrisk.sources.batches import AppendTable, KeyedTable
from txrisk.workspace import materialize

WINDOWS_SCHEMA = (
    "instance_id bigint, window_end bigint, feature string, request_id bigint, n_rows bigint, "
    "psi double"
)
_VALUES = ", ".join(f"{column}: {sql_type}" for column, sql_type in VALUE_TYPES.items())
RECENT_SCHEMA = f"instance_id bigint, recent array<struct<position: bigint, {_VALUES}>>"


class DriftMonitor:
    """Appends the PSI of each closed window to the ``window_psi`` table exactly once.

    Requests are ordered by id within a micro-batch. Requests in later batches are ordered after
    them, regardless of id.
    """

    def __init__(
        self,
        spark: SparkSession,
        baseline: Baseline,
        output_dir: str,
        window: CountWindow = CountWindow(),
    ):
        self.baseline = baseline
        self.window = window
        self.windows = AppendTable(spark, f"{output_dir}/window_psi", WINDOWS_SCHEMA)
        self.recent = KeyedTable(
            spark, f"{output_dir}/recent_requests", RECENT_SCHEMA, ["instance_id"]
        )

    def observe(self, valid_df: DataFrame, batch_id: int) -> DataFrame:
        """Process a micro-batch of valid requests and return the windows that it closes."""
        numbered_df = materialize(self._numbered(valid_df, batch_id))
        # Carried-over requests have no id, so the windows they closed are not emitted again.
        closed_windows = window_psi(
            numbered_df, self.baseline, "request_id", ["instance_id"], self.window
        )
        written_windows = self.windows.write(closed_windows, batch_id)
        recent_df = numbered_df.filter(
            F.col("position") > F.col("n_seen") - self.window.size
        )
        recent_array = F.sort_array(
            F.collect_list(F.struct("position", *FEATURE_COLUMNS))
        )
        self.recent.upsert(
            recent_df.groupBy("instance_id").agg(recent_array.alias("recent")), batch_id
        )
        return written_windows

    def _numbered(self, valid_df: DataFrame, batch_id: int) -> DataFrame:
        """Assign carried-over and new requests their cumulative ``position`` per instance."""
        incoming_df = valid_df.selectExpr(
            "instance_id", "request_id", *FEATURE_COLUMNS, "1L AS advance"
        )
        carryover_df = (
            self.recent.read(before=batch_id)
            .join(
                incoming_df.select("instance_id").distinct(), "instance_id", "left_semi"
            )
            .selectExpr("instance_id", "recent[0].position AS oldest", "inline(recent)")
            # Seed the running total with the oldest row's position to count all earlier requests.
            .selectExpr(
                "instance_id",
                "position AS earlier",
                *FEATURE_COLUMNS,
                "if(position = oldest, position, 1) AS advance",
            )
        )
        combined_df = carryover_df.unionByName(incoming_df, allowMissingColumns=True)
        order_by = ["request_id", "earlier"]
        return with_running_totals(
            combined_df, ["instance_id"], order_by, ["advance"]
        ).selectExpr(
            "instance_id",
            "request_id",
            *FEATURE_COLUMNS,
            "advance_so_far AS position",
            "advance_total AS n_seen",
        )
