r"""Column expressions on ``text``, shared by all operators.

Words are delimited by ASCII whitespace, matching ``\S+`` in Spark.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def normalize_whitespace(text: Column) -> Column:
    """Collapse consecutive whitespace to a single space and trim both ends."""
    return F.trim(
        F.regexp_replace(F.regexp_replace(text, r"[\x09-\x0D]", " "), "  +", " ")
    )


def count_spaced_words(spaced: Column) -> Column:
    """Count the words in the output of ``normalize_whitespace`` without splitting it."""
    n_spaces = F.octet_length(spaced) - F.octet_length(F.replace(spaced, F.lit(" ")))
    return F.when(spaced == "", 0).otherwise(n_spaces + 1).cast("long")


def word_count(text: Column) -> Column:
    """Count the words in ``text``."""
    return bind(normalize_whitespace(text), count_spaced_words)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``.

    The optimizer may inline an ordinary column into a lambda, where it would be re-evaluated for
    every array element.
    """
    return F.transform(F.array(value), func)[0]


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)
