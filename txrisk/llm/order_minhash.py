"""Near-duplicate detection by Order MinHash (Marçais et al., 2019) and banded alignment.

Each text is a sequence of word shingles, tagged with their occurrence index. Each hash function
samples the few smallest shingles, and that sample, in text order, forms an LSH bucket key. Texts
that share a bucket are candidate pairs, which are verified by alignment.

Buckets are neither self-joined nor capped. Members are first compared with a single pivot, which
clusters a large group of duplicates in linear time. Members of buckets that still span several
clusters are re-indexed by their rarest shingles (prefix filtering), which keeps every similar pair
and prunes most others. Passes with new pivots then repeat until no bucket spans multiple clusters.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_hexdigest

from txrisk.llm.alignment import ROUNDING_TOLERANCE, are_similar
from txrisk.llm.arrays import (
    GOLDEN_RATIO_64,
    split_batches_by_bytes,
    ngram_hashes,
    mix_hashes,
    word_hashes,
)
from txrisk.llm.components import EDGE_SCHEMA, connected_components
from txrisk.llm.text import text_or_empty
from txrisk.workspace import lookup_table, materialize, ship_package

# Pivot count and sort order for each pass. A typical text matches most of its bucket. Later passes
# pick small clusters first: once they have all been pivots, a large cluster needs none of its own.
TYPICAL_FIRST = ("n_rarer", "doc_id")
SMALL_FIRST = ("class_size", "doc_id")
FIRST_PASSES = ((1, TYPICAL_FIRST), (1, TYPICAL_FIRST), (64, SMALL_FIRST))
# Stay below 1,000 pivots so that Spark applies the window group limit before the shuffle.
LATER_PASS = (999, SMALL_FIRST)
MAX_HASHES_PER_BATCH = 2**21
MAX_BATCH_BYTES = 2**22


@dataclass(frozen=True)
class OrderMinHash:
    """Order MinHash parameters, shingling and LSH bucketing.

    Similarity is one minus the edit distance between two shingle sequences, normalised by the
    longer length. With the defaults, a pair at the threshold shares a bucket with probability
    0.999, and a pair at 0.9 is missed with probability below 1e-7.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    sample_size: int = 4
    n_hashes: int = 32
    seed: int = 0

    @cached_property
    def _multipliers(self) -> np.ndarray:
        rng = np.random.default_rng(self.seed)
        return rng.integers(2**64, size=self.n_hashes, dtype=np.uint64) | np.uint64(1)

    def shingles(self, text: str) -> np.ndarray:
        """Hash the lower-cased word n-grams. A text under n words is padded to one shingle."""
        hashes = word_hashes(text.lower())
        if len(hashes) < self.shingle_words:
            hashes = np.pad(hashes, (0, self.shingle_words - len(hashes)))
        return ngram_hashes(hashes, self.shingle_words, self.shingle_words)

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Compute one bucket key per hash function from its smallest shingles, in text order."""
        occurrence_hashes = _hash_with_occurrence_index(shingles)
        sample_size = min(self.sample_size, len(occurrence_hashes))
        step = max(1, MAX_HASHES_PER_BATCH // len(occurrence_hashes))
        positions = np.empty((self.n_hashes, sample_size), np.int64)
        for start in range(0, self.n_hashes, step):
            ranks = np.outer(self._multipliers[start : start + step], occurrence_hashes)
            positions[start : start + step] = np.argpartition(
                ranks, sample_size - 1, axis=1
            )[:, :sample_size]
        keys = self._multipliers
        for sampled in occurrence_hashes[np.sort(positions, axis=1)].T:
            keys = (keys + sampled) * GOLDEN_RATIO_64
        return keys.view(np.int64)


def cluster_near_duplicates(
    documents: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Assign each ``doc_id`` a ``class_id``: the smallest id in its near-duplicate cluster.

    Clusters are connected components of similar texts. Null and empty texts are duplicates of each
    other. Texts shorter than a shingle match only texts with the same words, and long texts are not
    truncated. Rows sharing an id are one document, counted in ``n_rows``. Rows with a null id are
    excluded and other columns are ignored. Empty input returns no rows.
    """
    ship_package(documents.sparkSession)
    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    texts = texts.filter("doc_id IS NOT NULL")
    sketches = materialize(_compute_sketches(texts, method))
    canonical_ids = lookup_table(
        sketches.groupBy("digest")
        .agg(F.min("doc_id").alias("original"), F.count("*").alias("n_copies"))
        .filter("n_copies > 1")
        .drop("n_copies")
    )
    sketches = sketches.join(canonical_ids, "digest", "left")
    is_duplicate = F.coalesce(F.col("doc_id") != F.col("original"), F.lit(False))
    components = _link_similar(sketches.filter(~is_duplicate), texts, method)
    components = connected_components(
        components.union(sketches.filter(is_duplicate).select("doc_id", "original"))
    )
    return (
        sketches.groupBy("doc_id")
        .agg(F.count("*").alias("n_rows"))
        .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", F.coalesce("root", "doc_id").alias("class_id"), "n_rows")
    )


def drop_near_duplicates(
    documents: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Deduplicate documents, keeping the full row with the smallest id in each cluster.

    Ties on that id are broken by row content. All rows with a null id are kept.
    """
    clusters = cluster_near_duplicates(documents, method)
    duplicates = lookup_table(clusters.filter("doc_id != class_id OR n_rows > 1"))
    rows = documents.select("doc_id", F.struct("*").alias("document"))
    retained_rows = rows.join(duplicates, "doc_id", "left_anti")
    tied_rows = rows.join(duplicates.filter("doc_id = class_id"), "doc_id", "left_semi")
    first_by_content = F.min_by("document", F.to_json("document")).alias("document")
    return retained_rows.union(
        tied_rows.groupBy("doc_id").agg(first_by_content)
    ).select("document.*")


def _hash_with_occurrence_index(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle together with its zero-based occurrence index."""
    sorted_shingles = np.sort(shingles)
    if (sorted_shingles[1:] != sorted_shingles[:-1]).all():
        return mix_hashes(shingles)
    occurrence_index = np.empty(len(shingles), np.uint64)
    run_starts = np.searchsorted(sorted_shingles, sorted_shingles)
    occurrence_index[np.argsort(shingles, kind="stable")] = (
        np.arange(len(shingles)) - run_starts
    )
    return mix_hashes(shingles + occurrence_index)


def _compute_sketches(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", MAX_BATCH_BYTES):
            sequences = [method.shingles(text) for text in batch["text"].to_pylist()]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "digest": [xxh3_128_hexdigest(shingles) for shingles in sequences],
                    "length": [len(shingles) for shingles in sequences],
                    "buckets": [method.buckets(shingles) for shingles in sequences],
                }
            )

    schema = "doc_id bigint, digest string, length bigint, buckets array<bigint>"
    return texts.mapInArrow(sketch_batches, schema)


def _link_similar(
    sketches: DataFrame, texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Compute the connected components of the similarity graph over distinct texts."""
    singleton_exprs = "doc_id AS class_id", "1L AS class_size", "0L AS n_rarer"
    members = sketches.selectExpr(
        "explode(buckets) AS bucket", "doc_id", "length", *singleton_exprs
    )
    members = _filter_unresolved_buckets(members)
    texts = materialize(_join_member_texts(members, texts).distinct())
    components = sketches.sparkSession.range(0).selectExpr("id AS node", "id AS root")
    for pass_index, (n_pivots, sort_columns) in enumerate(
        chain(FIRST_PASSES, repeat(LATER_PASS))
    ):
        if members.isEmpty():
            break
        pivot_rank = F.row_number().over(
            Window.partitionBy("bucket").orderBy(*sort_columns)
        )
        pivots = lookup_table(
            members.withColumn("turn", pivot_rank).filter(F.col("turn") <= n_pivots)
        )
        edges = _verify_candidate_pairs(
            _candidates(members, pivots, method), texts, method
        )
        components = connected_components(components.union(edges))
        non_pivots = members.join(pivots, ["bucket", "doc_id"], "left_anti")
        members = _filter_unresolved_buckets(_with_cluster_ids(non_pivots, components))
        if pass_index == 0 and not members.isEmpty():
            texts = materialize(_join_member_texts(members, texts))
            members = _filter_unresolved_buckets(_build_prefix_index(texts, method))
    return components


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Keep buckets that span multiple clusters, deduplicating those with identical members."""
    unresolved_buckets = lookup_table(
        members.groupBy("bucket")
        .agg(
            (F.min("class_id") != F.max("class_id")).alias("mixed"),
            F.sum(F.xxhash64("doc_id").cast("decimal(20)")).alias("members_hash"),
        )
        .filter("mixed")
        .groupBy("members_hash")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket")
    )
    return materialize(members.join(unresolved_buckets, "bucket", "left_semi"))


def _join_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    clusters = lookup_table(
        members.select("doc_id", "class_id", "class_size").distinct()
    )
    return texts.select("doc_id", "text").join(clusters, "doc_id")


def _with_cluster_ids(members: DataFrame, components: DataFrame) -> DataFrame:
    cluster_sizes = components.groupBy(F.col("root").alias("class_id")).agg(
        (F.count("*") + 1).alias("size")
    )
    return (
        members.join(
            lookup_table(components.withColumnRenamed("node", "doc_id")),
            "doc_id",
            "left",
        )
        .withColumn("class_id", F.coalesce("root", "doc_id"))
        .join(lookup_table(cluster_sizes), "class_id", "left")
        .withColumn("class_size", F.coalesce("size", F.lit(1)))
        .select(*members.columns)
    )


def _candidates(
    members: DataFrame, pivots: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Pair members with same-bucket pivots from other clusters, applying a length filter."""
    min_length = (method.min_similarity - ROUNDING_TOLERANCE) * F.greatest(
        "member.length", "pivot.length"
    )
    id_columns = ("member.doc_id", "pivot.doc_id")
    return (
        members.alias("member")
        .join(pivots.alias("pivot"), "bucket")
        .filter(F.col("member.class_id") != F.col("pivot.class_id"))
        .filter(F.least("member.length", "pivot.length") >= min_length)
        .select(
            F.greatest(*id_columns).alias("node"), F.least(*id_columns).alias("root")
        )
        .distinct()
    )


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    def filter_similar_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "node_text", MAX_BATCH_BYTES):
            get_shingles = lru_cache(maxsize=None)(method.shingles)
            text_pairs = zip(
                batch["node_text"].to_pylist(), batch["root_text"].to_pylist()
            )
            is_similar = [
                are_similar(*map(get_shingles, pair), method.min_similarity)
                for pair in text_pairs
            ]
            yield batch.select(["node", "root"]).filter(pa.array(is_similar))

    for side in ("node", "root"):
        pairs = pairs.join(
            texts.selectExpr(f"doc_id AS {side}", f"text AS {side}_text"), side
        )
    return pairs.mapInArrow(filter_similar_pairs, EDGE_SCHEMA)


def _build_prefix_index(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    """Index each text by its k + 1 rarest occurrence-tagged shingles, where k is its edit budget.

    The rarest shingle shared by two similar texts is always in both prefixes. This does not hold
    for texts that merely share a common passage, since each has enough rarer shingles of its own.
    """
    keyed_texts = texts.select("*", F.xxhash64("text").alias("text_key"))
    key_columns = [column for column in keyed_texts.columns if column != "text"]

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", MAX_BATCH_BYTES):
            sequences = (
                _hash_with_occurrence_index(method.shingles(text.as_py()))
                for text in batch["text"]
            )
            shingle_lists = pa.array(
                [shingles.view(np.int64) for shingles in sequences]
            )
            yield batch.select(key_columns).append_column("shingles", shingle_lists)

    schema = (
        "".join(f"{key} bigint, " for key in key_columns) + "shingles array<bigint>"
    )
    shingles = (
        keyed_texts.mapInArrow(extract_shingles, schema)
        .withColumn("length", F.size("shingles").cast("long"))
        .select(*key_columns, "length", F.explode("shingles").alias("bucket"))
    )
    shared_shingle_counts = lookup_table(
        shingles.groupBy("bucket").count().filter("count > 1")
    )
    return (
        shingles.join(shared_shingle_counts, "bucket")
        .groupBy(*key_columns, "length")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "bucket"))).alias("by_rarity")
        )
        .withColumn("n_unique", F.col("length") - F.size("by_rarity"))
        .select("*", F.posexplode("by_rarity.bucket").alias("place", "bucket"))
        .withColumn("n_rarer", F.col("n_unique") + F.col("place"))
        .filter(
            F.col("n_rarer")
            <= (1 - method.min_similarity + ROUNDING_TOLERANCE) * F.col("length")
        )
        .select("bucket", "doc_id", "length", "class_id", "class_size", "n_rarer")
    )
