"""Track training runs in the ``training_runs``, ``run_params`` and ``run_metrics`` tables.

A tracking folder has the same layout as a data folder, so run reports and jobs that read the
registry can use it directly. A run is appended to ``training_runs`` when it ends. It appears in
``run_progress`` as soon as it starts, and stays marked as running there if its job crashes.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime
from threading import Lock
from uuid import uuid4

from pyspark.sql import SparkSession

from txrisk.schema import TABLE_SCHEMAS
from txrisk.sources.batches import KeyedTable
from txrisk.sources.tables import create_local_dataframe, table_path

THRESHOLD_PARAM = "decision_threshold"
CV_METRIC = "cv_roc_auc"
TEST_METRICS = ("test_f1", "test_precision", "test_recall")
RUNNING = "RUNNING"
FINISHED = "FINISHED"
FAILED = "FAILED"
KILLED = "KILLED"
PROGRESS_SCHEMA = (
    "run_id bigint, parent_run_id bigint, run_name string, run_status string, "
    "started_at timestamp_ntz, ended_at timestamp_ntz, n_running bigint, n_finished bigint, "
    "n_broken bigint, best_cv_auc double"
)


def new_id() -> int:
    """Generate a random positive 64-bit id without coordination between jobs."""
    return uuid4().int & (2**62 - 1)


def now() -> datetime:
    """Return the current UTC time as a naive datetime, like all timestamps in the tables."""
    return datetime.now(UTC).replace(tzinfo=None)


def progress_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of each run's current status and its training run's trial statistics.

    Rows with ``ended_at`` take precedence, so a late start record cannot reopen a completed run.
    """
    return KeyedTable(
        spark, f"{folder}/run_progress", PROGRESS_SCHEMA, ["run_id"], ["ended_at"]
    )


@dataclass
class RunRecord:
    """The parameters, metrics and metadata of a training run or trial."""

    name: str
    params: dict[str, object] = field(default_factory=dict)
    parent_run_id: int | None = None
    metrics: dict[str, float] = field(default_factory=dict)
    importances: Sequence[tuple[str, float, int]] = ()
    run_id: int = field(default_factory=new_id)
    status: str = RUNNING
    started_at: datetime = field(default_factory=now)
    ended_at: datetime | None = None

    def as_row(self) -> tuple:
        """Return the record as a ``training_runs`` row."""
        timestamps = self.started_at, self.ended_at
        return self.run_id, self.parent_run_id, self.name, self.status, *timestamps


class Run(RunRecord):
    """A tracked training run whose trials may run in multiple threads."""

    def __init__(self, spark: SparkSession, folder: str, name: str):
        super().__init__(name)
        self._spark, self._folder = spark, folder
        self._trials: list[RunRecord] = []
        self._writing = Lock()

    @contextmanager
    def trial(self, params: Mapping[str, object]) -> Iterator[RunRecord]:
        """Yield a new trial for the caller to populate, recording its start and end."""
        trial = RunRecord(f"{self.name}_trial", dict(params), self.run_id)
        with self._writing:
            self._trials.append(trial)
        with self.recording(trial):
            yield trial

    @contextmanager
    def recording(self, record: RunRecord) -> Iterator[None]:
        """Record a run or trial as running on entry, and log its final status on exit."""
        with self._writing:
            self._show_progress()
        status = KILLED
        try:
            yield
            status = FINISHED
        except Exception:
            status = FAILED
            raise
        finally:
            with self._writing:
                record.status, record.ended_at = status, now()
                self._log(record)
                self._show_progress()

    def _log(self, record: RunRecord) -> None:
        entries_by_table = {
            "run_params": [
                (k, str(v)) for k, v in record.params.items() if v is not None
            ],
            "run_metrics": [(k, v, record.ended_at) for k, v in record.metrics.items()],
            "run_importances": record.importances,
        }
        for table, entries in entries_by_table.items():
            if entries or table != "run_importances":
                rows = [(record.run_id, *entry) for entry in entries]
                append_rows(self._spark, self._folder, table, rows)
        # Write the run last so that readers never see a run without its logs.
        append_rows(self._spark, self._folder, "training_runs", [record.as_row()])

    def _show_progress(self) -> None:
        finished = [trial for trial in self._trials if trial.status == FINISHED]
        n_running = sum(trial.status == RUNNING for trial in self._trials)
        counts = n_running, len(finished), len(self._trials) - n_running - len(finished)
        best_auc = max(
            (t.metrics[CV_METRIC] for t in finished if CV_METRIC in t.metrics),
            default=None,
        )
        rows = [
            (*record.as_row(), *counts, best_auc) for record in (self, *self._trials)
        ]
        table = progress_table(self._spark, self._folder)
        table.upsert(
            create_local_dataframe(self._spark, rows, PROGRESS_SCHEMA).coalesce(1)
        )


@contextmanager
def tracked_run(spark: SparkSession, folder: str, name: str) -> Iterator[Run]:
    """Yield a new run for the caller to populate, recording its start and end."""
    run = Run(spark, folder, name)
    with run.recording(run):
        yield run


def append_rows(
    spark: SparkSession, folder: str, table: str, rows: Sequence[tuple]
) -> None:
    """Atomically append a few rows to a table as a single file."""
    df = create_local_dataframe(spark, rows, TABLE_SCHEMAS[table])
    df.coalesce(1).write.mode("append").parquet(table_path(folder, table))
