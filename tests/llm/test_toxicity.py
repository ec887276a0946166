"""The label model sees through noisy voters, and held-out toxic documents score high."""

from __future__ import annotations

import numpy as np
import pytest

from gridlens.llm.toxicity import (document_toxicity, fit_label_model, fit_toxicity, joined_voters, score_toxicity,
                                   terms_of)


def test_terms():
    assert terms_of("Bad BADGERS!! no") == {"bad", "badgers", "badg*", "!!", "no"}
    assert terms_of(None) == set()


def test_label_model_corrects_wrong_labels():
    random = np.random.default_rng(1)
    truth = random.random(4000) < 0.3
    votes = np.stack([random.random(4000) < np.where(truth, 0.8, 0.02) for _ in range(8)], axis=1).astype(np.float32)
    labels = np.where(random.random(4000) < 0.02, ~truth, truth).astype(int)
    posterior = fit_label_model(votes, labels)
    assert np.mean((posterior > 0.5) == truth) > np.mean(labels == truth)


def test_correlated_voters_vote_once():
    votes = np.array([[1, 1, 0], [0, 1, 0], [0, 0, 1]], np.float32)
    correlation = np.array([[1, 0.9, 0], [0.9, 1, 0], [0, 0, 1]])
    assert joined_voters(votes, correlation).tolist() == [[1, 0], [1, 0], [0, 1]]


@pytest.fixture(scope="module")
def weights(spark):
    # Made-up texts: every third calls someone a grumblefoot.
    rows = [(i, f"note {i} about the garden" + " you grumblefoot" * (i % 3 == 0), int(i % 3 == 0)) for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return fit_toxicity(docs, docs)


def test_odd_rows(spark, weights):
    rows = [(1, "the garden, grumblefoot"), (2, "the garden"), (3, None), (4, ""), (None, "Grumblefoot!"), (2, "the garden")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = score_toxicity(docs, weights).collect()
    assert sorted((str(r.doc_id), r.predicted) for r in found) == [("1", 1), ("2", 0), ("2", 0), ("3", 0), ("4", 0), ("None", 1)]
    assert score_toxicity(docs.limit(0), weights).count() == 0


def test_without_both_classes_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "text", 0)], "doc_id long, text string, toxic int")
    assert fit_toxicity(docs, docs) == {}
    assert [r.score for r in score_toxicity(docs, {}).collect()] == [0.0]


def test_held_out_documents(spark, root):
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic")
    rows = document_toxicity(spark, root).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.score for r in rows if r.toxic]) > 3 * np.mean([r.score for r in rows if not r.toxic])
    assert np.mean([r.predicted == r.toxic for r in rows]) > 0.9
