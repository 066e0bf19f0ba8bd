"""Select rows at exact ranks without sorting or shuffling the full table.

Splitting a table at a rank only requires the sort key of the row at that rank. Once the key is
known, each side of the split is a filter that can be pushed down to the Parquet scan.
"""

from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.literals import sql_value

SORT_ROWS = 50_000
SPLIT_BITS = 10

Key = tuple[int | datetime | None, ...]


@dataclass(frozen=True)
class KeyRange:
    """A contiguous range of sort keys, with its row count and each key column's min and max."""

    size: int
    low: Key
    high: Key


class RankIndex:
    """Row counts per sort key range, refined only for ranges that contain a requested rank.

    ``key_cols`` are integer or ``timestamp_ntz`` columns that form a unique key; the first may be
    null, which sorts last. ``bucket_exprs`` are SQL expressions that split the sort order into a
    bounded number of initial ranges, such as calendar days. Each refinement pass is an aggregation
    that splits the target ranges into about a thousand buckets on the first non-constant key
    column, so any number of rows may share a timestamp. A range is sorted once it has at most
    ``sort_rows`` rows.
    """

    def __init__(
        self,
        rows: DataFrame,
        key_cols: Sequence[str],
        bucket_exprs: Sequence[str] = (),
        sort_rows: int = SORT_ROWS,
    ):
        self._rows = rows.selectExpr(*key_cols)
        self._keys = key_cols
        self._sort_rows = sort_rows
        self.spans = _sort_key_ranges(
            self._count(self._rows, [f"{key_cols[0]} IS NULL", *bucket_exprs])
        )
        self.size = sum(span.size for span in self.spans)

    def first_rows(
        self, counts: Sequence[int], stored_by: str | None = None
    ) -> list[Column]:
        """Return a predicate matching exactly the first n rows for each n in ``counts``.

        Spark cannot prune Parquet row groups on ``timestamp_ntz``. ``stored_by`` names an integer
        key that roughly follows the storage order; bounds on it are added to enable pruning.
        """
        predicates = {}
        for count, key in self.keys_at(
            [n for n in counts if 0 < n < self.size]
        ).items():
            predicates[count] = self._at_or_before(key)
            if stored_by:
                predicates[count] = self._with_bounds(
                    predicates[count], count, stored_by
                )
        return [F.expr(predicates.get(count, str(count > 0))) for count in counts]

    def keys_at(self, ranks: Sequence[int]) -> dict[int, Key]:
        """Return the sort key of the row at each 1-based rank."""
        if not ranks:
            return {}
        while True:
            span_offsets = self._spans_holding(ranks)
            oversized_spans = [
                span for span in span_offsets if span.size > self._sort_rows
            ]
            if not oversized_spans:
                break
            self._split(oversized_spans)
        offset_cases = " ".join(
            f"WHEN {self._inside(span)} THEN {n}L" for span, n in span_offsets.items()
        )
        order_by = ", ".join(f"{key} NULLS LAST" for key in self._keys)
        rank_sql = (
            f"_before + row_number() OVER (PARTITION BY _before ORDER BY {order_by})"
        )
        matched_df = (
            self._within(span_offsets)
            .selectExpr("*", f"CASE {offset_cases} END AS _before")
            .selectExpr(f"{rank_sql} AS _rank", *self._keys)
            .filter(f"_rank IN ({', '.join(map(str, ranks))})")
        )
        return {row[0]: row[1:] for row in matched_df.collect()}

    def _spans_holding(self, ranks: Sequence[int]) -> dict[KeyRange, int]:
        """Map each key range containing a requested rank to the number of rows preceding it."""
        offsets = list(accumulate((span.size for span in self.spans), initial=0))
        span_indices = (bisect_left(offsets, rank) - 1 for rank in ranks)
        return {self.spans[i]: offsets[i] for i in span_indices}

    def _split(self, spans: Sequence[KeyRange]) -> None:
        bucket_cases = " ".join(
            f"WHEN {self._inside(span)} THEN array({i}, {self._slice_of(span)})"
            for i, span in enumerate(spans)
        )
        subspans = self._count(self._within(spans), [f"CASE {bucket_cases} END"])
        self.spans = _sort_key_ranges(
            [*subspans, *(span for span in self.spans if span not in spans)]
        )

    def _slice_of(self, span: KeyRange) -> str:
        for key, low, high in zip(self._keys, span.low, span.high):
            if low == high:
                continue
            width = high - low
            if isinstance(low, datetime):
                key = _microseconds_sql(key)
                width = width // timedelta(microseconds=1)
            return (
                f"shiftright(bigint({key}), {max(width.bit_length() - SPLIT_BITS, 0)})"
            )
        raise ValueError(
            f"{span.size} rows share the key {span.low}; keys must be unique"
        )

    def _count(self, rows: DataFrame, group_exprs: Sequence[str]) -> list[KeyRange]:
        min_max_aggs = [
            F.expr(f"{agg}({key})") for agg in ("min", "max") for key in self._keys
        ]
        stats_df = rows.groupBy(*map(F.expr, group_exprs)).agg(
            F.expr("count(*)"), *min_max_aggs
        )
        n_keys = len(self._keys)
        stats = (row[len(group_exprs) :] for row in stats_df.collect())
        return [
            KeyRange(size, tuple(bounds[:n_keys]), tuple(bounds[n_keys:]))
            for size, *bounds in stats
        ]

    def _within(self, spans: Iterable[KeyRange]) -> DataFrame:
        return self._rows.filter(" OR ".join(map(self._inside, spans)))

    def _inside(self, span: KeyRange) -> str:
        return " AND ".join(
            (
                f"{key} IS NULL"
                if low is None
                else f"{key} >= {sql_value(low)} AND {key} <= {sql_value(high)}"
            )
            for key, low, high in zip(self._keys, span.low, span.high)
        )

    def _with_bounds(self, predicate: str, rank: int, key: str) -> str:
        (boundary_idx,) = map(self.spans.index, self._spans_holding([rank]))
        key_idx = self._keys.index(key)
        max_before = max(span.high[key_idx] for span in self.spans[: boundary_idx + 1])
        min_after = min(span.low[key_idx] for span in self.spans[boundary_idx:])
        return f"({predicate} OR {key} < {min_after}) AND {key} <= {max_before}"

    def _at_or_before(self, upper_bound: Key) -> str:
        predicate = "true"
        for key, value in reversed(list(zip(self._keys, upper_bound))):
            if value is None:
                predicate = f"({key} IS NOT NULL OR {predicate})"
            else:
                bound_sql = sql_value(value)
                comparison = (
                    f"{key} < {bound_sql} OR {key} = {bound_sql} AND {predicate}"
                )
                predicate = f"({key} IS NOT NULL AND ({comparison}))"
        return predicate


def _sort_key_ranges(spans: Iterable[KeyRange]) -> list[KeyRange]:
    return sorted(spans, key=lambda span: (span.low[0] is None, *span.low))


def _microseconds_sql(time_col: str) -> str:
    minutes_sql = f"unix_date(date({time_col})) * 1440L + hour({time_col}) * 60 + minute({time_col})"
    return f"({minutes_sql}) * 60000000 + bigint(extract(SECOND FROM {time_col}) * 1000000)"
