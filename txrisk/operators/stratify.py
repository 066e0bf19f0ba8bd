"""Repeatable random draws that keep the mix of fraud and legitimate rows exactly.

Every row gets a ticket, a hash of its key, the seed and the purpose of the draw. Within a class
the lowest tickets form the first group, the next ones the second, and so on. Only the tickets at
the borders between groups are looked up, so a draw is a projection: it shuffles no rows and does
not depend on how they are stored. Draws for different purposes are independent.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.operators.selection import RankIndex
from txrisk.operators.splits import validate_ratio
from txrisk.schema import LABEL, ROW_KEY, SEED

SAMPLE_FRACTION = 0.1
TRAIN_FRACTION = 0.8
CLASSES = (0, 1)

ClassCounts = Mapping[int, int]


@dataclass(frozen=True)
class StratifiedSplit:
    """A DataFrame with a group assignment column, and the class counts of each group."""

    rows: DataFrame
    column: str
    groups: Sequence[ClassCounts]

    @property
    def class_sizes(self) -> ClassCounts:
        """The row count per class across all groups."""
        return {label: sum(group[label] for group in self.groups) for label in CLASSES}

    def group(self, group_idx: int) -> DataFrame:
        """Return the rows assigned to the given group."""
        return self.rows.filter(F.col(self.column) == group_idx).drop(self.column)


def allocate_class_quotas(counts: ClassCounts, n_samples: int) -> dict[int, int]:
    """Allocate ``n_samples`` across classes in proportion to their row counts.

    Uses the largest remainder method, breaking ties in favor of the lower label.
    """
    total = max(sum(counts.values()), 1)
    quotas = {label: n_samples * count // total for label, count in counts.items()}
    by_remainder = sorted(
        counts, key=lambda label: (-(n_samples * counts[label] % total), label)
    )
    for label in by_remainder[: n_samples - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def fold_sizes(counts: ClassCounts, n_folds: int) -> list[dict[int, int]]:
    """Compute fold sizes that differ by at most one row, both per class and in total."""
    folds = [
        {label: count // n_folds for label, count in counts.items()}
        for _ in range(n_folds)
    ]
    remainder_labels = [
        label for label, count in counts.items() for _ in range(count % n_folds)
    ]
    for i, label in enumerate(remainder_labels):
        folds[i % n_folds][label] += 1
    return folds


def draw_sample(
    df: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SEED
) -> StratifiedSplit:
    """Assign ``fraction`` of the rows to the sample (group 0) and the rest to group 1."""
    return _StratifiedSplitter(df, "sample", seed).divide(fraction)


def draw_holdout(
    df: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> StratifiedSplit:
    """Assign ``train_fraction`` of the rows to train (group 0) and the rest to test (group 1)."""
    return _StratifiedSplitter(df, "holdout", seed).divide(train_fraction)


def draw_folds(df: DataFrame, n_folds: int, seed: int = SEED) -> StratifiedSplit:
    """Assign rows to stratified cross-validation folds, numbered from 0 in ``fold_no``."""
    if n_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    splitter = _StratifiedSplitter(df, "folds", seed)
    return splitter.deal(fold_sizes(splitter.class_sizes, n_folds), "fold_no")


def value_by_class(values: Mapping[int, float]) -> Column:
    """Map each row's class label to its entry in ``values``."""
    return F.when(F.col(LABEL) == 1, values[1]).otherwise(values[0])


def count_classes(df: DataFrame) -> dict[int, int]:
    """Return the legitimate and fraud row counts, keyed by label."""
    counts = df.selectExpr(
        *(f"count_if({LABEL} = {label})" for label in CLASSES)
    ).first()
    return dict(zip(CLASSES, counts))


def fraud_weight(counts: ClassCounts) -> float | None:
    """Return the fraud class weight that balances the classes, or None if there is no fraud."""
    return counts[0] / counts[1] if counts[1] else None


class _StratifiedSplitter:
    def __init__(self, df: DataFrame, salt: str, seed: int):
        row_hash = F.xxhash64(F.lit(f"{salt}:{seed}"), ROW_KEY)
        self._rows = df.withColumn("_ticket", row_hash)
        self._index = RankIndex(
            self._rows, [LABEL, "_ticket", ROW_KEY], [LABEL, "shiftright(_ticket, 57)"]
        )
        counts = Counter()
        for span in self._index.spans:
            counts[span.low[0]] += span.size
        if not set(counts) <= set(CLASSES):
            raise ValueError(f"every row must have a {LABEL} of 0 or 1")
        self.class_sizes = {label: counts[label] for label in CLASSES}

    def divide(self, fraction: float) -> StratifiedSplit:
        validate_ratio(fraction)
        sample_counts = allocate_class_quotas(
            self.class_sizes, int(self._index.size * fraction)
        )
        remaining_counts = {
            label: self.class_sizes[label] - sample_counts[label] for label in CLASSES
        }
        return self.deal([sample_counts, remaining_counts], "group_no")

    def deal(self, groups: Sequence[ClassCounts], column: str) -> StratifiedSplit:
        # In (label, hash) order, all groups of the first class precede those of the second.
        boundaries = list(
            accumulate(group[label] for label in CLASSES for group in groups)
        )
        predicates = self._index.first_rows(boundaries)
        group_idx = F.coalesce(
            *(F.when(p, i % len(groups)) for i, p in enumerate(predicates))
        )
        return StratifiedSplit(
            self._rows.withColumn(column, group_idx).drop("_ticket"), column, groups
        )
