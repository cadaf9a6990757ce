"""Test the weak-supervision label model and the quality scorer trained on its output."""

import random

import numpy as np
import pytest

from mainstreet.llm.quality import LabelModel, score_quality, train_quality_model
from tests.helpers import collect_rows, collect_sorted_tuples
from tests.llm.corpus import make_numbered_documents, generate_prose


def generate_corrupted_prose(rng: random.Random) -> str:
    """Generate low-quality test text by applying a random corruption to prose."""
    words = generate_prose(rng, rng.randint(30, 200)).split()
    return rng.choice(
        [
            " ".join(word + rng.choice("#~^=") * 2 for word in words),
            " ".join(word.upper() + "!!!" for word in words),
            " > ".join(word for word in words if len(word) > 3),
            " ".join(words[:2] * 60),
            " ".join(word for word in words[:25] for _ in range(20)),
        ]
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    true_labels = np.where(rng.random(50_000) < 0.6, 1, -1)[:, None]
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    is_correct = rng.random((len(true_labels), 5)) < accuracies
    votes = np.where(is_correct, true_labels, -true_labels) * (
        rng.random(is_correct.shape) < 0.8
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.6, abs=0.05)
    assert model.accuracies.mean(axis=0) == pytest.approx(accuracies, abs=0.04)
    model_preds = model.posterior(votes) > 0.5
    majority_preds = votes.sum(axis=1) >= 0
    assert np.mean(model_preds == (true_labels[:, 0] > 0)) > np.mean(
        majority_preds == (true_labels[:, 0] > 0)
    )


def test_model_separates_unseen_low_quality_text_from_prose(spark):
    rng = random.Random(2)

    def generate_texts() -> list[str]:
        clean_texts = [generate_prose(rng, rng.randint(5, 400)) for _ in range(300)]
        return clean_texts + [generate_corrupted_prose(rng) for _ in range(60)]

    model = train_quality_model(make_numbered_documents(spark, generate_texts()))
    texts = [*generate_texts(), None, "", " \n", generate_prose(rng, 200_000)]
    scored_df = score_quality(make_numbered_documents(spark, texts), model)
    keep_flags = [
        keep for _, keep in collect_sorted_tuples(scored_df, "doc_id", "keep")
    ]
    assert sum(keep_flags[:300]) >= 297 and sum(keep_flags[300:360]) <= 1
    assert keep_flags[360:] == [False, False, False, True]


def test_keeps_all_documents_in_clean_corpus(spark):
    rng = random.Random(3)
    texts = [generate_prose(rng, rng.randint(1, 300)) for _ in range(200)]
    assert all(
        row["keep"]
        for row in collect_rows(score_quality(make_numbered_documents(spark, texts)))
    )


def test_predictions_match_held_out_manual_labels(spark, data_root):
    documents_df, labels_df = (
        spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet")
        for name in ("documents", "labels")
    )
    rows = collect_sorted_tuples(
        score_quality(documents_df).join(labels_df, "doc_id"), "quality", "keep"
    )
    for quality in (0, 1):
        assert (
            np.mean([keep == quality for label, keep in rows if label == quality])
            > 0.98
        )
