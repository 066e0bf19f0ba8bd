"""Corpus pipeline from raw documents to token ids: clean, deduplicate, mask PII, mix and tokenize.

Each stage takes a SparkSession, the previous stage's output and the table directory. All but the
last return the ``documents`` schema with ``n_chars`` recomputed. Extra columns are dropped, null
ids, languages and sources pass through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.line_frequency import clean_documents
from txrisk.llm.mixing import apply_mix_plan
from txrisk.llm.order_minhash import drop_near_duplicates
from txrisk.llm.pii import fit_pii_detector
from txrisk.llm.queries import plan_standard_mix, tokenize_with_digests
from txrisk.sources.tables import table_path
from txrisk.workspace import ScratchTable, scratch_scope

COLUMNS = ("doc_id", "text", "lang", "source")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate lines and drop null, short, repetitive or mostly boilerplate texts."""
    return _with_char_count(clean_documents(docs.select(*COLUMNS)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster."""
    return _with_char_count(drop_near_duplicates(docs.select(*COLUMNS)))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``. No rows are dropped."""
    return _with_char_count(fit_pii_detector(docs).redact(docs.select(*COLUMNS)))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the mix weights, preserving ids and dropping texts with no words."""
    return _with_char_count(apply_mix_plan(plan_standard_mix(docs.select(*COLUMNS))))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and of the decoded bytes."""
    return tokenize_with_digests(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", remove_near_duplicates),
    ("pii", mask_personal_data),
    ("mixing", mix_to_weights),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each reads its input from Parquet in the shared directory.

    A stage's scratch input and intermediate tables are dropped as soon as its output is written.
    """
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    output_table = None
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        with scratch_scope():
            input_table, output_table = output_table, ScratchTable(
                stage(spark, docs, sf_dir)
            )
        if input_table:
            input_table.drop()
        docs = output_table.rows
    return final_stage(spark, docs, sf_dir)


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))
