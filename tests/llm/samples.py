"""Small test corpora. All texts and PII are synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.sources.tables import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "no break here\x1cat\x85all \x00 İß 😀 漢字 é",
    "x" * 30_000,
    "again " * 20_000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "document",
        "size",
        "key",
        "taken",
        "kept",
        "score",
        "spans",
        "class_id",
        "label",
        "row",
    ),
    *("n_words", "bucket", "root", "count", "id", "shard", "with.dot"),
)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: int, n_words: int) -> str:
    """Generate random words, with almost no overlap between different texts."""
    rng = random.Random(seed)
    lengths = rng.choices(range(3, 9), k=n_words)
    return " ".join("".join(rng.choices(string.ascii_lowercase, k=n)) for n in lengths)


def replace_words(text: str, positions: Iterable[int], prefix: str = "edit") -> str:
    """Replace the word at each given position with ``prefix`` followed by that position."""
    words = text.split()
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def make_corpus_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that collide with internal names."""
    extra_columns = {name: F.lit("mine") for name in CONFLICTING_COLUMNS}
    return (
        create_local_dataframe(spark, rows, schema)
        .withColumns(extra_columns)
        .repartition(3)
    )


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a single-source documents DataFrame with sequential ids starting at 0."""
    return make_corpus_df(
        spark, [(doc_id, text, "site") for doc_id, text in enumerate(texts)]
    )
