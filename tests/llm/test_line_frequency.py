"""Test the quality rules against Python and SQL reference implementations."""

import random
import re
from collections import Counter

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    make_documents_df,
    random_text,
    split_words,
)
from tests.support import assert_matches_sql, get_physical_plan
from txrisk.llm import line_frequency
from txrisk.llm.line_frequency import LineRules, clean_documents, evaluate_documents
from txrisk.llm.queries import evaluate_line_frequency
from txrisk.llm.queries_sql import LINE_FREQUENCY_VERDICTS
from txrisk.workspace import materialize


def measures(text):
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    repetition_counts = len(lines) - len(set(lines)), len(repeated_positions)
    return len(words), sum(map(len, words)), n_symbols, *repetition_counts, failed


def test_quality_metrics_match_reference(spark):
    rng = random.Random(0)
    parts = ["a ", "a ", "b ", "é#  ", "\n", "\r\n", "\t", "😀<"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        *(
            f"{random_text(1, 5)} {random_text(2, n)} {random_text(1, 5)}"
            for n in (39, 40)
        ),
    ]
    results = (
        evaluate_documents(make_documents_df(spark, texts))
        .sort("document.doc_id")
        .collect()
    )
    assert [row[1:7] for row in results] == list(map(measures, texts))
    assert [row.kept for row in results[-2:]] == [False, True]


def test_removes_boilerplate_lines_per_host(spark):
    banners = ["Page 1 of 9", "PAGE 22 of 3 ", "\tpage 3  of 4\r", "page 4 of 5"]
    rows = [
        (n, f"{banner}\n{random_text(n, 12)}\n\nend{'x' * n}", None)
        for n, banner in enumerate(banners)
    ]
    rows += [(None, f"{banners[0]}\n{random_text(9, 12)}", "other")]
    documents = make_corpus_df(spark, rows)
    cleaned_df = clean_documents(documents)
    assert cleaned_df.columns == documents.columns
    assert dict(cleaned_df.select("doc_id", "text").collect()) == {
        **{n: text.split("\n", 1)[1] for n, text, _ in rows[:-1]},
        None: rows[-1][1],
    }


def test_rejects_mostly_boilerplate_documents(spark):
    content_word_counts = [0, 9, 19, 20, 200]
    texts = [f"{random_text(99, 60)}\n{random_text(n, n)}" for n in content_word_counts]
    results = (
        evaluate_documents(make_documents_df(spark, texts)).sort("n_words").collect()
    )
    assert [row.n_kept_words for row in results] == content_word_counts
    assert [row.kept for row in results] == [False, False, False, True, True]


def test_counts_duplicates_once_and_keeps_rare_lines(spark):
    rows = [(n // 2, random_text(0, 20), "site") for n in range(12)]
    rows += [
        (n, "shared line\n" * (n < 24) + random_text(n, 20), "site")
        for n in range(20, 30)
    ]
    results = evaluate_documents(
        make_corpus_df(spark, rows), rules=LineRules(max_host_share=0.5)
    ).collect()
    assert [(row.kept, row.n_removed_lines) for row in results] == [(True, 0)] * len(
        rows
    )


def test_cleaning_does_not_shuffle_documents(spark):
    documents = materialize(
        make_documents_df(spark, [f"menu\n{random_text(n, 12)}" for n in range(8)])
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "hashpartitioning" not in get_physical_plan(clean_documents(documents))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_removes_all_boilerplate_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(line_frequency, "MAX_BROADCAST_ROWS", 0)
    menus = [
        "".join(f"{random_text(-k, 2)}\n" for k in range(size))
        for size in (0, 1, 2, 7, 8, 9, 64)
    ]
    rows = [
        (n, menus[n // 4] + random_text(n + 99, 50), f"site{n // 4}")
        for n in range(4 * len(menus))
    ]
    cleaned_df = clean_documents(make_corpus_df(spark, rows)).select("doc_id", "text")
    assert sorted(cleaned_df.collect()) == [
        (n, random_text(n + 99, 50)) for n, _, _ in rows
    ]


def test_empty_input_returns_no_rows(spark):
    assert clean_documents(make_documents_df(spark, [])).collect() == []


def test_job_matches_reference_sql_without_python_udfs(spark, tables):
    result_df = evaluate_line_frequency(spark, tables)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
    assert_matches_sql(result_df, tables, LINE_FREQUENCY_VERDICTS)
