"""Tests for training and converting MLlib gradient-boosted tree models."""

import math
import os
from dataclasses import replace

import numpy as np
import pytest

from tests.samples import make_transactions_df, make_transactions
from tests.support import pairwise_auc
from txrisk.functions.features import is_labelled
from txrisk.models import mllib
from txrisk.models.mllib import BoostedSettings
from txrisk.operators.scoring import with_probability, with_response

SEEN = "row_index < 6000"
UNSEEN = "row_index >= 6000"
BOOSTED_SETTINGS = BoostedSettings(n_trees=30, max_depth=3, fraud_weight=8.0)


@pytest.fixture(scope="module")
def labelled(spark):
    return make_transactions_df(spark, make_transactions(9000)).filter(is_labelled())


def compute_auc(scored_df):
    return pairwise_auc(
        *zip(*scored_df.select("fraud_probability", "tx_fraud").collect())
    )


def test_converted_model_matches_mllib_probabilities(spark, labelled):
    vectors_df = mllib.to_weighted_vectors(labelled, 8.0)
    mllib_model = mllib.build_classifier(
        replace(BOOSTED_SETTINGS, n_trees=3, max_depth=6)
    ).fit(vectors_df)
    expected = [
        row.probability[1] for row in mllib_model.transform(vectors_df).collect()
    ]
    scored_rows = with_probability(
        labelled, mllib.to_ensemble(spark, mllib_model)
    ).collect()
    assert [row.fraud_probability for row in scored_rows] == pytest.approx(
        expected, rel=1e-12
    )
