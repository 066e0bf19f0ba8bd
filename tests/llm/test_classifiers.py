"""Test the quality and toxicity classifiers on held-out labels. The insults are made up."""

import math
import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    make_documents_df,
    random_text,
)
from tests.support import load_rows, pairwise_auc
from txrisk.llm import queries
from txrisk.llm.examples import sample_labelled_documents
from txrisk.llm.subword_classifier import fit_subword_classifier
from txrisk.llm.toxicity import (
    ToxicitySettings,
    fit_toxicity_classifier,
    log_count_ratios,
)
from txrisk.sources.tables import create_local_dataframe

FIT_FUNCTIONS = [fit_subword_classifier, fit_toxicity_classifier]


def make_labels_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id bigint, label int")


def junk(text, number):
    return text.replace(" ", " | ") if number % 8 else " ".join(text.split()[:2] * 20)


def insulting(text, number):
    return (
        f"{text} {'BLORGFACE' if number % 8 else 'snarfwit'} {random_text(-number, 5)}"
    )


@pytest.mark.parametrize(("fit", "spoil"), list(zip(FIT_FUNCTIONS, [junk, insulting])))
def test_scores_held_out_and_edge_case_texts(spark, fit, spoil):
    y_true = [int(n % 4 == 0) for n in range(400)]
    texts = [
        spoil(random_text(n, 40), n) if label else random_text(n, 40)
        for n, label in enumerate(y_true)
    ]
    documents = make_documents_df(spark, texts + EDGE_CASE_TEXTS * 2)
    labels = [
        *enumerate(y_true[:300]),
        (400, 0),
        (401, None),
        (None, 1),
        (0, 1),
        (999, 1),
    ]
    scored_df = (
        fit(documents, make_labels_df(spark, labels)).score(documents).sort("doc_id")
    )
    assert scored_df.columns == documents.columns
    scores = np.array([row.score for row in scored_df.collect()])
    assert np.mean((scores[300:400] > 0.5) == y_true[300:]) >= 0.98
    edge_scores, duplicate_scores = np.split(scores[400:], 2)
    assert (
        (edge_scores == duplicate_scores).all()
        and edge_scores[0] == edge_scores[1]
        and ((0 <= edge_scores) & (edge_scores <= 1)).all()
    )


@pytest.mark.parametrize("fit", FIT_FUNCTIONS)
def test_fit_handles_no_labels_or_single_class(spark, fit):
    documents = make_documents_df(spark, [random_text(0, 20), random_text(1, 20)])
    empty_df = make_documents_df(spark, [])
    untrained_model = fit(empty_df, make_labels_df(spark, []))
    assert untrained_model.score(empty_df).collect() == []
    assert [row.score for row in untrained_model.score(documents).collect()] == [
        0.5,
        0.5,
    ]
    single_class_model = fit(documents, make_labels_df(spark, [(0, 1)]))
    assert all(row.score > 0.5 for row in single_class_model.score(documents).collect())


def test_sampling_respects_limits_and_ignores_row_order(spark):
    rows = [(n, f"{n:010}", None) for n in range(50)]
    labels = make_labels_df(spark, [(n, n % 2) for n in range(100)])
    row_limited = sample_labelled_documents(
        make_corpus_df(spark, rows), labels, 20, 10**6
    ).collect()
    byte_limited = sample_labelled_documents(
        make_corpus_df(spark, rows[::-1] * 2), labels, 20, 75
    ).collect()
    assert len(row_limited) == 20 and sorted(byte_limited) == sorted(row_limited)[:7]


def test_log_count_ratios_use_smoothed_document_frequencies(spark):
    settings = ToxicitySettings(char_ngrams=(3, 3), min_evidence=3.0)
    rows = [("x", 1)] * 9 + [("x", 0), ("y", 0), ("y", 1)] + [("z", 0)] * 8
    ratios = log_count_ratios(
        create_local_dataframe(spark, rows, "text string, label int"), settings
    )
    actual = [ratios[settings.features(text)].item() for text in "xyz"]
    assert actual == pytest.approx([math.log(10 / 2), 0, math.log(1 / 9)])


@pytest.mark.parametrize(
    ("job", "label", "threshold"),
    [(queries.score_quality, "quality", 0.3), (queries.score_toxicity, "toxic", 0.5)],
)
def test_job_predicts_held_out_labels_without_leakage(
    spark, tables, tmp_path, job, label, threshold
):
    labels = load_rows(tables, "labels")
    held_out = {
        r["doc_id"]: r[label]
        for r in labels
        if zlib.crc32(b"%d" % r["doc_id"]) % 5 == 0
    }
    scored_pdf = job(spark, tables).toPandas().set_index("doc_id").sort_index()
    test_pdf = scored_pdf.loc[list(held_out)]
    assert (
        test_pdf.held_out.all()
        and (scored_pdf.predicted == (scored_pdf.score >= threshold)).all()
    )
    assert np.mean(test_pdf.predicted == list(held_out.values())) > 0.9
    assert pairwise_auc(test_pdf.score, list(held_out.values())) > 0.8

    shutil.copy(f"{tables}/documents.parquet", tmp_path)
    flipped_labels = [
        r | {label: 1 - r[label]} if r["doc_id"] in held_out else r for r in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    rescored_pdf = job(spark, str(tmp_path)).sort("doc_id").toPandas()
    assert list(rescored_pdf.score) == pytest.approx(list(scored_pdf.score))
