"""Jobs that run each operator on a full table, given a Spark session and a Parquet directory."""

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.byte_bpe import Vocabulary, encode_documents
from txrisk.llm.hash_forest import nearest_neighbours
from txrisk.llm.html_extraction import fit_extractor
from txrisk.llm.language_model import fit_language_model
from txrisk.llm.lattice import PieceVocabulary
from txrisk.llm.line_frequency import evaluate_documents
from txrisk.llm.mixing import cycling_weights, plan_mix
from txrisk.llm.order_minhash import cluster_near_duplicates
from txrisk.llm.pii import fit_pii_detector
from txrisk.llm.pii_spans import BASE_PATTERNS
from txrisk.llm.subword_classifier import fit_subword_classifier
from txrisk.llm.toxicity import fit_toxicity_classifier
from txrisk.operators.balance import repartition_small_scan
from txrisk.sources.tables import table_path

BYTE_BPE_FILE = "byte_bpe_multi_50k.tiktoken"
PIECE_FILE = "piece_bpe_32k.model"
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5


def evaluate_line_frequency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute quality metrics and flag the documents kept after per-source boilerplate removal."""
    evaluated = evaluate_documents(_read(spark, sf_dir, "documents"))
    return evaluated.select("document.doc_id", "*").drop("document", "clean_text")


def find_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the high-confidence kinds."""
    documents = _read_repartitioned_documents(spark, sf_dir)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    detections = fit_pii_detector(documents).find(documents)
    return detections.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*BASE_PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def score_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's quality with a classifier trained on 80% of the labels."""
    return _classify(
        spark, sf_dir, "quality", fit_subword_classifier, QUALITY_THRESHOLD
    )


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's toxicity with a classifier trained on 80% of the labels."""
    return _classify(
        spark, sf_dir, "toxic", fit_toxicity_classifier, TOXICITY_THRESHOLD
    )


def score_likelihood(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under a language model trained on 6 of 7 folds."""
    documents = _read_repartitioned_documents(spark, sf_dir)
    held_out = _in_fold(2, 7)
    vocabulary = PieceVocabulary.read(tokenizer_path(PIECE_FILE, tokenizer_dir))
    scored = fit_language_model(documents.filter(~held_out), vocabulary).score(
        documents
    )
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard data mix."""
    plan = plan_standard_mix(_read(spark, sf_dir, "documents"))
    return plan.select("document.doc_id", "*", "document.source").drop("document")


def group_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the smallest id in its cluster of exact and near duplicates."""
    return cluster_near_duplicates(_read_repartitioned_documents(spark, sf_dir)).select(
        "doc_id", "class_id"
    )


def search_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each vector whose id is divisible by 50."""
    embeddings = _read(spark, sf_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 50 = 0"), k=5)


def encode_and_decode(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize every document and return digests of its token ids and decoded bytes."""
    return tokenize_with_digests(
        _read_repartitioned_documents(spark, sf_dir), tokenizer_dir
    ).drop("token_ids")


def extract_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main content of every web page."""
    pages = _read(spark, sf_dir, "pages").select("page_id", "url", "html")
    extracted = fit_extractor(pages).extract(repartition_small_scan(pages, "page_id"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def plan_standard_mix(documents: DataFrame) -> DataFrame:
    """Plan a mix of 1.5x the corpus size, with cycling source weights 5, 2, 1 and a 2-epoch cap."""
    return plan_mix(
        documents, cycling_weights([5, 2, 1]), total_share=1.5, max_epochs=2
    )


def tokenize_with_digests(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize with the multilingual vocabulary and add SHA-256 digests for auditing."""
    vocabulary = Vocabulary.read(tokenizer_path(BYTE_BPE_FILE, tokenizer_dir))
    return encode_documents(documents, vocabulary, with_decoded=True).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS ARRAY<STRING>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to ``$TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"give the folder that holds {filename}, or set TOKENIZER_DIR")
    return os.path.join(folder, filename)


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def _read_repartitioned_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_small_scan(
        _read(spark, folder, "documents").select("doc_id", "text"), "doc_id"
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _classify(
    spark: SparkSession, folder: str, label: str, fit: Callable, threshold: float
) -> DataFrame:
    documents = _read_repartitioned_documents(spark, folder)
    held_out = _in_fold(0, 5)
    labels = _read(spark, folder, "labels").select(
        "doc_id", F.col(label).alias("label")
    )
    scored = fit(documents, labels.filter(~held_out)).score(documents)
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
