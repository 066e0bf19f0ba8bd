"""Deterministic, size-bounded sampling of training examples."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.llm.text import text_or_empty
from txrisk.workspace import lookup_table, materialize

OVERSAMPLING = 10


def hash_sample_prefilter(
    column: str, sample_size: int, population_size: Column
) -> Column:
    """Return a predicate for rows whose hash is low enough to be among the lowest ``sample_size``.

    A plain top-k would send that many rows from every partition to a single task, so this map-side
    filter first reduces the input to a small multiple of the sample size.
    """
    fraction = OVERSAMPLING * sample_size / F.greatest(population_size, F.lit(1))
    return F.xxhash64(column) <= 2.0**63 * (2 * fraction - 1)


def sample_by_hash(
    df: DataFrame, column: str, sample_size: int, population_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` of at most ``population_size`` rows by hashing ``column``."""
    candidates = df.filter(
        hash_sample_prefilter(column, sample_size, F.lit(population_size))
    )
    return candidates.orderBy(F.xxhash64(column)).limit(sample_size)


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    """Sample up to ``max_examples`` untruncated texts totalling at most ``max_bytes``.

    ``labels`` has ``doc_id`` and ``label``. The result has ``draw`` (the text hash), ``text`` and
    ``label``. Ids are sampled by hash, so the sample is independent of partitioning and the corpus
    is only scanned. Labels other than 0 and 1 are ignored. Texts are deduplicated, and labelled 1
    if any duplicate is.
    """
    valid_labels = materialize(
        labels.filter(F.col("label").isin(0, 1))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    sample = lookup_table(
        sample_by_hash(valid_labels, "doc_id", max_examples, valid_labels.count())
    )
    texts = documents.select("doc_id", text_or_empty().alias("text")).join(
        sample, "doc_id"
    )
    deduplicated = texts.groupBy("text").agg(F.max("label").alias("label"))
    examples = materialize(
        deduplicated.select(F.xxhash64("text").alias("draw"), "text", "label")
    )
    sizes = sorted(examples.select("draw", F.octet_length("text")).collect())
    cumulative_bytes = accumulate(size for _, size in sizes)
    cutoff_hash = next(
        (
            text_hash
            for (text_hash, _), total in zip(sizes, cumulative_bytes)
            if total > max_bytes
        ),
        None,
    )
    return (
        examples
        if cutoff_hash is None
        else examples.filter(F.col("draw") < cutoff_hash)
    )
