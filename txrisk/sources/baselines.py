"""Read and write the baseline file, a JSON object mapping features to training-time profiles.

Each entry has ``mean``, ``std`` and three ``quantiles``. Newer files add ``counts`` and ``bins``,
the histogram used for drift monitoring. Features without a valid histogram cannot be monitored.
"""

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.parsing import (
    parse_decimal,
    extract_json_literal,
    extract_single_object,
    parse_json_with_sentinel,
)
from txrisk.operators.drift import Baseline, Histogram
from txrisk.operators.profile import QUANTILES
from txrisk.schema import FEATURES
from txrisk.sources import files
from txrisk.sources.tables import create_local_dataframe

BASELINE_FILE = "baseline.json"
MAX_FILE_CHARACTERS = 2**24

STORED_TYPE = (
    "map<string, struct<mean: double, std: double, quantiles: array<double>, "
    "counts: array<bigint>, bins: array<double>>>"
)
ENTRY_FIELDS = "mean string, std string, quantiles string, counts string, bins string"


def write_baseline(
    spark: SparkSession, folder: str, profile: Iterable[Row], baseline: Baseline
) -> str:
    """Write or replace the baseline file in ``folder`` and return its path."""
    statistics = {row.feature: row for row in profile}
    document = {
        feature: {
            "mean": statistics[feature].mean,
            "std": statistics[feature].std,
            "quantiles": [statistics[feature][name] for name in QUANTILES],
            "counts": list(histogram.counts),
            "bins": list(histogram.edges),
        }
        for feature, histogram in baseline.items()
    }
    with files.publishing(spark, folder, BASELINE_FILE) as staging:
        files.write_file(spark, staging, json.dumps(document, indent=2))
    return f"{folder}/{BASELINE_FILE}"


def read_baseline_bins(spark: SparkSession, path: str) -> DataFrame:
    """Read a file written by ``write_baseline`` as one row per feature and bin."""
    entries = spark.read.text(path, wholetext=True).select(
        F.explode(F.from_json("value", STORED_TYPE)).alias("feature", "entry")
    )
    return entries.selectExpr(
        "*", "posexplode(entry.counts) AS (bin_no, bin_count)"
    ).selectExpr(
        "feature",
        "bin_no",
        "entry.bins[bin_no] AS low_edge",
        "entry.bins[bin_no + 1] AS high_edge",
        "bin_count",
        "aggregate(entry.counts, 0L, (total, n) -> total + n) AS n_values",
        "entry.mean",
        "entry.std",
        *(f"entry.quantiles[{i}] AS {name}" for i, name in enumerate(QUANTILES)),
    )


def load_baseline(spark: SparkSession, path: str) -> Baseline:
    """Load the histograms from a single baseline file."""
    text = files.read_text(spark, files.resolve_published_path(spark, path))
    baseline_df = create_local_dataframe(
        spark, [(0, text)], "baseline_id int, json_text string"
    )
    return load_latest_baseline(baseline_df)


def load_latest_baseline(baseline_files: DataFrame) -> Baseline:
    """Load the valid histograms from the file with the highest ``baseline_id``."""
    entries = _load_latest_entries(baseline_files).items()
    return {
        feature: Histogram(e.edges, e.counts) for feature, e in entries if e.has_bins
    }


def load_latest_medians(baseline_files: DataFrame) -> dict[str, float | None]:
    """Load the feature medians from the file with the highest ``baseline_id``."""
    return {
        feature: entry.p50
        for feature, entry in _load_latest_entries(baseline_files).items()
    }


def with_document(baseline_files: DataFrame) -> DataFrame:
    """Add ``document``, mapping top-level keys to text; null unless the file is one JSON object."""
    parsed = baseline_files.selectExpr(
        "*", f"{parse_json_with_sentinel('json_text')} AS document"
    )
    return parsed.withColumn(
        "document", F.expr(extract_single_object("json_text", "document"))
    )


def describe_entries(documents: DataFrame) -> DataFrame:
    """Flatten the output of ``with_document`` to one row per file and feature.

    ``counts`` and ``edges`` are the last columns. Duplicate features keep their last occurrence,
    and values that are not finite numbers become null.
    """

    def parse_number(value: str) -> str:
        return parse_decimal(extract_json_literal(value, "json_text"))

    def parse_array(name: str) -> str:
        return f"transform(from_json(entry.{name}, 'array<string>'), item -> {parse_number('item')})"

    is_last = (
        "array_position(reverse(map_keys(document)), item.key) = size(document) - place"
    )
    entries = f"filter(map_entries(document), (item, place) -> {is_last})"
    total = "aggregate(counts, 0D, (total, count) -> total + count)"
    is_valid_histogram = (
        "size(edges) = size(counts) + 1 AND edges = sort_array(array_compact(edges)) "
        "AND forall(counts, count -> count >= 0 AND count = rint(count)) "
        f"AND {total} > 0 AND {total} < {2.0**62}D"
    )
    histogram_exprs = {
        "n_bins": "size(counts)",
        "n_values": "aggregate(counts, 0L, (total, count) -> total + bigint(count))",
        "low_edge": "edges[0]",
        "high_edge": "element_at(edges, -1)",
        "counts": "CAST(counts AS array<bigint>)",
        "edges": "edges",
    }
    return (
        documents.selectExpr("*", f"inline({entries})")
        .selectExpr("*", f"from_json(value, '{ENTRY_FIELDS}') AS entry")
        .selectExpr(
            "baseline_id",
            "key AS feature",
            *(f"{parse_number(f'entry.{name}')} AS {name}" for name in ("mean", "std")),
            *(
                f"get({parse_array('quantiles')}, {i}) AS {name}"
                for i, name in enumerate(QUANTILES)
            ),
            f"{parse_array('counts')} AS counts",
            f"{parse_array('bins')} AS edges",
        )
        .selectExpr("*", f"coalesce({is_valid_histogram}, false) AS has_bins")
        .selectExpr(
            "* EXCEPT (counts, edges)",
            *(
                f"if(has_bins, {expr}, NULL) AS {name}"
                for name, expr in histogram_exprs.items()
            ),
        )
    )


def _load_latest_entries(baseline_files: DataFrame) -> dict[str, Row]:
    """Validate the latest file's size and collect its entries for ``FEATURES``, in that order."""
    size_error = F.raise_error(
        F.lit("the newest baseline is too large to be a feature profile")
    )
    within_limit = F.length("json_text") <= MAX_FILE_CHARACTERS
    text = F.when(within_limit, F.col("json_text")).otherwise(size_error)
    latest = (
        baseline_files.orderBy(F.desc("baseline_id"))
        .limit(1)
        .withColumn("json_text", text)
    )
    entries = describe_entries(with_document(latest)).filter(
        F.col("feature").isin(*FEATURES)
    )
    by_feature = {entry.feature: entry for entry in entries.collect()}
    return {
        feature: by_feature[feature] for feature in FEATURES if feature in by_feature
    }
