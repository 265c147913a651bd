import random
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from intentloop.llm.quality.classifier import (
    drop_low_quality,
    fit_quality,
    score_quality,
)
from intentloop.llm.quality.network import fit_network
from intentloop.llm.quality.passages import split_passages, extract_features
from intentloop.llm.queries import quality_scores
from intentloop.sources.formats import create_df
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text
from tests.support import collect_rows, run_sql

# Synthetic spam text.
SPAM = " BUY!!! NOW $$$ " * 30


def labels(spark, label_pairs):
    rows = [{"doc_id": i, "quality": label} for i, label in label_pairs]
    return create_df(spark, rows, "doc_id long, quality int, text string")


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def verdicts(docs_df, network):
    return collect_rows(
        docs_df.select(score_quality(F.col("text"), network).alias("v")).select("v.*")
    )


@pytest.fixture(scope="module")
def corpus():
    """Generate clean documents, inserting a single spam span into each odd-indexed one."""
    rng = random.Random(1)
    text_pairs = [
        [generate_text(rng, rng.randrange(20, 400)) for _ in "ab"] for _ in range(300)
    ]
    return [
        (SPAM if doc_id % 2 else " ").join(pair)
        for doc_id, pair in enumerate(text_pairs)
    ]


@pytest.fixture(scope="module")
def network(spark, corpus):
    labels_df = labels(spark, [(i, 1 - i % 2) for i in range(300)])
    return fit_quality(documents(spark, corpus), labels_df)


def test_attention_locates_spam_passage(spark, corpus, network):
    for doc_id, row in enumerate(verdicts(documents(spark, corpus), network)):
        assert (row["score"] < 0.5) == doc_id % 2
        if doc_id % 2:
            passage_midpoint = (
                (row["key_passage"] + 0.5) / row["n_passages"] * len(corpus[doc_id])
            )
            assert (
                -130 < passage_midpoint - corpus[doc_id].index(SPAM) < len(SPAM) + 130
            )


def test_training_ignores_held_out_invalid_and_duplicate_labels(spark, corpus, network):
    label_pairs = [(i, i % 2 if held_out(i) else 1 - i % 2) for i in range(300)]
    label_pairs += [(None, 1), (1, None), (2, 7), (999, 0), *label_pairs[:9]]
    docs_df = documents(
        spark, [*corpus, corpus[1], "no id"], [*range(300), 1, None]
    ).repartition(3)
    retrained = fit_quality(docs_df, labels(spark, label_pairs))
    assert all(
        np.allclose(retrained.weights[name], w) for name, w in network.weights.items()
    )


def test_training_uses_every_labelled_document_in_train_split(spark):
    rng = random.Random(3)
    texts = [generate_text(rng, 5 + i % 9) + SPAM[: i % 2 * 40] for i in range(7000)]
    labels_df = labels(spark, [(i, 1 - i % 2) for i in range(len(texts))])
    model = fit_quality(documents(spark, texts), labels_df)
    train_texts = pa.array([text for i, text in enumerate(texts) if not held_out(i)])
    assert model.centre == pytest.approx(
        extract_features(split_passages(train_texts)[0]).mean(axis=0), 1e-9
    )


def test_model_averaged_across_partitions_classifies_correctly(spark, corpus):
    docs_df = documents(spark, corpus)
    labels_df = labels(spark, [(i, 1 - i % 2) for i in range(300)])
    rows = verdicts(docs_df, fit_quality(docs_df, labels_df, part_bytes=80_000))
    assert [row["score"] < 0.5 for row in rows] == [i % 2 for i in range(300)]


def test_scores_edge_case_and_long_texts_without_truncation(spark, network):
    long_text = generate_text(random.Random(2), 300_000)
    rows = verdicts(
        documents(spark, [*EDGE_CASE_TEXTS, long_text, long_text + SPAM]), network
    )
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert rows[0] == rows[1] and rows[0]["n_passages"] == 1
    assert rows[-1]["key_passage"] >= rows[-1]["n_passages"] - 3
    assert rows[-1]["score"] < rows[-2]["score"]


def test_quality_filter_leaves_retained_rows_unchanged(spark, corpus, network):
    docs_df = documents(
        spark, [corpus[0], corpus[0], corpus[1], corpus[2]], [1, 1, 2, None]
    )
    assert (
        drop_low_quality(docs_df, network).collect()
        == docs_df.filter("NOT doc_id <=> 2").collect()
    )
    assert drop_low_quality(documents(spark, []), network).isEmpty()


def test_scores_default_to_one_half_without_labels(spark):
    untrained = fit_quality(documents(spark, []), labels(spark, []))
    assert {
        row["score"] for row in verdicts(documents(spark, EDGE_CASE_TEXTS), untrained)
    } == {0.5}


def test_held_out_accuracy_on_sample_documents(spark, sample):
    rows = collect_by_id(quality_scores(spark, sample))
    assert len(rows) == len(run_sql(sample, "SELECT doc_id FROM documents"))
    assert all(row["held_out"] == held_out(i) for i, row in rows.items())
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in rows.values())
    held_out_labels = [
        row for row in run_sql(sample, "FROM labels") if held_out(row["doc_id"])
    ]
    assert (
        np.mean(
            [
                rows[row["doc_id"]]["predicted"] == row["quality"]
                for row in held_out_labels
            ]
        )
        >= 0.97
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    features = rng.integers(256, size=(9, 5))
    bag_offsets = np.array([0, 1, 4, 9])
    targets = np.array([1, 0, 1])
    model = fit_network(features, bag_offsets, targets, 0)
    weights = {name: rng.normal(0, 0.5, w.shape) for name, w in model.weights.items()}

    def compute_loss(name, step):
        perturbed = replace(model, weights=weights | {name: weights[name] + step})
        score = perturbed.pool(perturbed.encode(features), bag_offsets).score
        return -np.log(np.where(targets, score, 1 - score)).mean()

    for name, gradient in (
        replace(model, weights=weights).gradient(features, bag_offsets, targets).items()
    ):
        step = rng.normal(0, 1e-6, gradient.shape)
        loss_delta = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert loss_delta == pytest.approx((gradient * step).sum(), 1e-4)
