"""Quality rules: strip the lines that a host repeats across documents, and reject what is depleted.

Everything here is a built-in expression. Only hashes of lines are shuffled to count them. Each
host's boilerplate is then sent to its texts, which stay where they were read.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.llm.text import (
    bind,
    count_spaced_words,
    normalize_whitespace,
    total,
    text_or_empty,
)
from txrisk.workspace import MAX_BROADCAST_ROWS, lookup_table, materialize

SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 5
# Looking ahead from each blank finds the windows of words although they overlap.
WINDOW = " (?=(" + " ".join([r"\S+"] * REPEAT_WINDOW) + "))"


@dataclass(frozen=True)
class LineRules:
    """A line is boilerplate when it is above both of the first two limits on its host."""

    max_documents: int = 3
    max_host_share: float = 0.01
    min_words: int = 10
    min_kept_share: float = 0.25
    max_repeat_percent: int = 20


def evaluate_documents(
    documents: DataFrame, host: str = "source", rules: LineRules = LineRules()
) -> DataFrame:
    """Measure each text, remove its boilerplate lines and decide whether it stays.

    Returns one row per input row, which is passed on whole as the struct ``document``, with

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``;
    - ``base_failed``: the text is too short or repeats itself too much;
    - ``n_removed_lines``, ``n_kept_words`` and ``clean_text``, after boilerplate is removed;
    - ``kept``: the text has not failed, and enough of its words remain.

    Lines are compared without regard to case, spacing or the values of digits. Repeated rows and
    exact copies count as one document and get the same verdict, so a text is never erased by its
    own copies. A null text is empty and fails. Rows with a null host form one host. Time grows as
    n log n with the length of a text. An empty table gives no rows.
    """
    keyed = documents.select(
        F.struct("*").alias("document"),
        F.xxhash64(host).alias("host_key"),
        F.xxhash64(text_or_empty()).alias("text_key"),
    )
    text = text_or_empty("document.text")
    by_host = _find_boilerplate(
        keyed.select("host_key", "text_key", text.alias("text")), rules
    )
    measured = keyed.select(
        "*",
        F.inline(F.transform(F.array(normalize_whitespace(text)), _word_stats)),
        F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        _count_duplicate_lines(text).alias("n_dup_lines"),
        _keyed_lines(text).alias("lines"),
    )
    found = F.filter(
        "lines",
        lambda line: _sorted_array_contains(line["line_key"], F.col("line_keys")),
    )
    # As the output of a generator, the lines are looked up once however often they are used.
    matched = measured.join(by_host, "host_key", "left").select(
        "*", F.explode(F.array(found)).alias("removed")
    )
    n_words = F.col("n_words")
    removed = F.col("removed")
    n_kept = n_words - total(removed["n_words"])
    failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    depleted = (n_kept < rules.min_words) | (n_kept < rules.min_kept_share * n_words)
    return matched.select(
        "document",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~(failed | depleted)).alias("kept"),
        F.size(removed).cast("long").alias("n_removed_lines"),
        n_kept.alias("n_kept_words"),
        _remove_lines(text, removed["line_no"]).alias("clean_text"),
    )


def clean_documents(
    documents: DataFrame, host: str = "source", rules: LineRules = LineRules()
) -> DataFrame:
    """Keep the rows that ``judge_documents`` accepts, with all columns and the cleaned text."""
    accepted = evaluate_documents(documents, host, rules).filter("kept")
    cleaned = F.col("document").withField("text", F.col("clean_text"))
    return accepted.select(cleaned.alias("document")).select("document.*")


def normalise_line(line: Column) -> Column:
    """Lower the case, turn each number into 0 and reduce white space to single inner spaces."""
    return F.regexp_replace(F.lower(normalize_whitespace(line)), "[0-9]+", "0")


def _keyed_lines(text: Column) -> Column:
    """The number, hash and word count of each line that has a word."""

    def described(line: Column, number: Column) -> Column:
        key = F.xxhash64(line)
        n_words = count_spaced_words(line)
        return F.struct(
            number.alias("line_no"), key.alias("line_key"), n_words.alias("n_words")
        )

    lines = F.transform(F.transform(F.split(text, "\n"), normalise_line), described)
    return F.filter(lines, lambda line: line["n_words"] > 0)


def _find_boilerplate(texts: DataFrame, rules: LineRules) -> DataFrame:
    """Give each host that has boilerplate the sorted ``line_keys`` of it.

    A line must be in a set share of a host's texts, so more texts do not make its list longer. If
    all lists together are too long to broadcast, they are joined by a shuffle, in which adaptive
    execution splits the large hosts.
    """
    lines = materialize(
        texts.select("host_key", "text_key", F.inline(_keyed_lines(F.col("text"))))
    )
    n_texts = F.count_distinct("text_key")
    host_sizes = lookup_table(lines.groupBy("host_key").agg(n_texts.alias("n_on_host")))
    # Stored, because a join straight onto an aggregate cannot be split on a large host.
    by_host = materialize(
        lines.groupBy("host_key", "line_key")
        .agg(n_texts.alias("n_with_line"))
        .filter(F.col("n_with_line") > rules.max_documents)
        .join(host_sizes, "host_key")
        .filter(F.col("n_with_line") > rules.max_host_share * F.col("n_on_host"))
        .groupBy("host_key")
        .agg(F.sort_array(F.collect_list("line_key")).alias("line_keys"))
    )
    n_keys = by_host.select(F.explode("line_keys")).count()
    return F.broadcast(by_host) if n_keys <= MAX_BROADCAST_ROWS else by_host


def _sorted_array_contains(key: Column, sorted_keys: Column) -> Column:
    """Search by halving, since a long text and its host's list may both hold very many lines."""

    def advance(place: Column, power: Column) -> Column:
        further = place + F.call_function("shiftleft", F.lit(1), power)
        return F.when(F.get(sorted_keys, further) <= key, further).otherwise(place)

    powers = F.sequence(F.log2(F.array_size(sorted_keys)).cast("int"), F.lit(0))
    return F.get(sorted_keys, F.aggregate(powers, F.lit(0), advance)) == key


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def rejoin(lines: Column) -> Column:
        remaining = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining, lambda number: lines[number]), "\n")

    return F.when(F.size(line_numbers) == 0, text).otherwise(
        bind(F.split(text, "\n"), rejoin)
    )


def _has_word(line: Column) -> Column:
    return line.rlike(r"\S")


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), _has_word)
    return bind(
        lines, lambda found: F.size(found) - F.size(F.array_distinct(found))
    ).cast("long")


def _word_stats(spaced: Column) -> Column:
    windows = F.regexp_extract_all(F.concat(F.lit(" "), spaced), F.lit(WINDOW), 1)
    return F.struct(
        count_spaced_words(spaced).alias("n_words"),
        F.length(F.replace(spaced, F.lit(" "))).cast("long").alias("word_chars"),
        bind(windows, _count_repeated_ngram_words).cast("long").alias("n_repeat_words"),
    )


def _count_repeated_ngram_words(windows: Column) -> Column:
    """Count the words under the windows that occur more than once."""

    def repeated_starts(by_hash: Column) -> Column:
        def has_twin(window: Column, index: Column) -> Column:
            before = F.get(by_hash, index - 1)
            after = F.get(by_hash, index + 1)
            return (window["hash"] == before["hash"]) | (
                window["hash"] == after["hash"]
            )

        return F.sort_array(F.filter(by_hash, has_twin)["start"])

    def covered(starts: Column) -> Column:
        def new_words(start: Column, index: Column) -> Column:
            return F.least(start - F.get(starts, index - 1), F.lit(REPEAT_WINDOW))

        return total(F.transform(starts, new_words))

    def placed(window: Column, start: Column) -> Column:
        return F.struct(F.xxhash64(window).alias("hash"), start.alias("start"))

    all_differ = F.size(F.array_distinct(windows)) == F.size(windows)
    starts = bind(F.sort_array(F.transform(windows, placed)), repeated_starts)
    return F.when(all_differ, 0).otherwise(bind(starts, covered))
