"""Split transactions chronologically into a training set and a later set for measuring drift."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.operators.running import with_row_number
from txrisk.operators.selection import RankIndex
from txrisk.schema import ROW_KEY, TIME

DRIFT_RATIO = 0.2
# The earliest fraction of the training split, small enough to train on in continuous integration.
CI_RATIO = 0.1
SKETCH_ACCURACY = 10_000


@dataclass(frozen=True)
class TimeSplit:
    """A DataFrame and its split predicates. The CI split is a subset of the training split."""

    rows: DataFrame
    in_train: Column
    in_ci: Column

    @property
    def train(self) -> DataFrame:
        """The training split: rows up to and including the cutoff."""
        return self.rows.filter(self.in_train)

    @property
    def drift(self) -> DataFrame:
        """The drift split: rows after the cutoff."""
        return self.rows.filter(~self.in_train)

    @property
    def ci(self) -> DataFrame:
        """The CI split: the earliest training rows."""
        return self.rows.filter(self.in_ci)

    @property
    def side(self) -> Column:
        """Each row's split name, either ``train`` or ``drift``."""
        return F.when(self.in_train, "train").otherwise("drift")

    def by_name(self) -> dict[str, DataFrame]:
        """Return all three splits, keyed by name."""
        return {"train": self.train, "drift": self.drift, "ci": self.ci}


def split_sizes(n_rows: int, drift_ratio: float = DRIFT_RATIO) -> tuple[int, int]:
    """Return the training and CI row counts for a dataset of ``n_rows`` rows."""
    validate_ratio(drift_ratio)
    n_train = n_rows - int(n_rows * drift_ratio)
    return n_train, int(n_train * CI_RATIO)


def validate_ratio(ratio: float) -> None:
    """Raise ``ValueError`` if the ratio is outside [0, 1]."""
    if not 0 <= ratio <= 1:
        raise ValueError(f"a share of rows must lie between 0 and 1, not {ratio}")


def validate_time_column(column: str, dtypes: Mapping[str, str]) -> None:
    """Raise ``ValueError`` unless the column is a ``timestamp_ntz``, ``bigint`` or ``int``."""
    if dtypes.get(column) not in ("timestamp_ntz", "bigint", "int"):
        raise ValueError(
            f"{column} must be a column of timestamps without zone or of integers"
        )


def time_order() -> list[Column]:
    """Return the transaction sort order: timestamp with nulls last, then arrival order."""
    return [F.asc_nulls_last(TIME), F.asc(ROW_KEY)]


def time_split(
    df: DataFrame,
    drift_ratio: float = DRIFT_RATIO,
    time_column: str = TIME,
    tie_breakers: Sequence[str] = (ROW_KEY,),
) -> TimeSplit:
    """Assign exactly the latest ``drift_ratio`` of rows to the drift split, without a global sort.

    The split is by row count, so equal timestamps can fall on both sides, ordered by
    ``tie_breakers``. Null timestamps sort last.
    """
    dtypes = dict(df.dtypes)
    validate_time_column(time_column, dtypes)
    bucket_exprs = (
        [f"date({time_column})"] if dtypes[time_column] == "timestamp_ntz" else []
    )
    index = RankIndex(df, [time_column, *tie_breakers], bucket_exprs)
    sizes = split_sizes(index.size, drift_ratio)
    return TimeSplit(df, *index.first_rows(sizes, stored_by=tie_breakers[0]))


def rank_by_time(df: DataFrame, drift_ratio: float = DRIFT_RATIO) -> DataFrame:
    """Add a 1-based ``time_rank`` and the derived ``data_split`` and ``in_ci`` columns."""
    numbered_df, n_rows = with_row_number(df, time_order())
    n_train, n_ci = split_sizes(n_rows, drift_ratio)
    return numbered_df.selectExpr(
        *df.columns,
        "position AS time_rank",
        f"if(position <= {n_train}, 'train', 'drift') AS data_split",
        f"position <= {n_ci} AS in_ci",
    )


def approx_cutoff(df: DataFrame, drift_ratio: float = DRIFT_RATIO) -> datetime | None:
    """Estimate the training cutoff in one pass, with relative rank error ``1 / SKETCH_ACCURACY``.

    Returns a timestamp present in the data, or None if there are no non-null timestamps.
    """
    validate_ratio(drift_ratio)
    nulls_last_sql = f"coalesce({TIME}, TIMESTAMP_NTZ'9999-12-31 23:59:59')"
    cutoff_agg = F.percentile_approx(
        F.expr(nulls_last_sql), 1.0 - drift_ratio, SKETCH_ACCURACY
    )
    cutoff, max_time = df.agg(cutoff_agg, F.max(TIME)).first()
    return None if max_time is None else min(cutoff, max_time)
