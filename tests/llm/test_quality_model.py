"""Test the quality classifier against the standard discriminant analysis formula and on held-out documents."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import collect_and_check, documents, junk, edge_case_rows, prose
from waypost.llm.quality_model import (
    PRIOR_WORDS,
    RIDGE,
    RATIO_FEATURES,
    fit_quality_model,
    score_quality,
    statistics,
)
from waypost.llm.queries import quality_classifier, read_table

LABELS_SCHEMA = "doc_id long, quality int"


def test_statistics_match_hand_computed_example():
    example, empty, null = statistics(
        pa.array(["go go go STOP!! 42 |\nthé end.", "", None])
    )
    counts = dict(
        zip(
            RATIO_FEATURES,
            np.sin(example[1:]) ** 2 * (8 + PRIOR_WORDS)
            - np.sin(empty[1:]) ** 2 * PRIOR_WORDS,
        )
    )
    expected = {"long": 2, "shouted": 1, "letterless": 2, "decorated": 2, "closing": 1}
    assert counts == pytest.approx(expected | {"stuttered": 2, "repeated_pairs": 1})
    assert np.array_equal(empty, null)


def test_scores_match_formula_and_generalize_to_unseen_documents(spark, rng):
    rows = [
        (n, (prose if n % 4 else junk)(rng, rng.randint(20, 200))) for n in range(400)
    ]
    # The valid labels are followed by ones that must be ignored: duplicate, null, out of range and conflicting.
    labels = [
        *((n, int(n % 4 > 0)) for n in range(200)),
        (0, 0),
        (None, 0),
        (300, None),
        (301, 7),
        (302, 0),
        (302, 1),
    ]
    edge_cases = edge_case_rows(rng)
    docs = documents(spark, rows + edge_cases)
    model = fit_quality_model(
        docs,
        spark.createDataFrame(labels, LABELS_SCHEMA),
        pooling=0.5,
        decorrelation=0.2,
    )
    scored_rows = collect_and_check(score_quality(docs, model), "doc_id", "score")
    scores = dict(scored_rows)

    features = statistics(pa.array([text for _, text in rows]))
    is_good = np.arange(400) % 4 > 0
    features_by_class = [
        features[:200][is_good[:200] == label] for label in (False, True)
    ]
    pooled_cov = (
        sum(
            len(class_features) * np.cov(class_features.T, bias=True)
            for class_features in features_by_class
        )
        / 200
    )
    densities = []
    for class_features in features_by_class:
        blended_cov = (np.cov(class_features.T, bias=True) + pooled_cov) / 2
        covariance = 0.8 * blended_cov + np.diag(
            0.2 * np.diag(blended_cov) + RIDGE * (features[:200].var(axis=0) + 1e-6)
        )
        centred = features - class_features.mean(axis=0)
        distances = np.einsum(
            "ni,ij,nj->n", centred, np.linalg.inv(covariance), centred
        )
        densities.append(
            len(class_features)
            * np.exp(-distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )
    assert [scores[n] for n in range(400)] == pytest.approx(
        densities[1] / sum(densities), rel=1e-6, abs=0
    )
    assert np.mean([(scores[n] >= 0.7) == is_good[n] for n in range(200, 400)]) >= 0.98
    assert len(scored_rows) == len(rows + edge_cases) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert scores[9000] == scores[9001] == scores[9002]


@pytest.mark.parametrize(
    "labels, score",
    [([], 1.0), ([(1, 1)], 1.0), ([(1, 0)], 0.0), ([(1, 0), (2, 1)], 0.5)],
)
def test_handles_insufficient_training_data(spark, labels, score):
    docs = documents(spark, [(1, "same"), (2, "same")])
    model = fit_quality_model(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert (
        collect_and_check(score_quality(docs, model), "score")
        == [(pytest.approx(score),)] * 2
    )


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert (
        collect_and_check(
            score_quality(
                docs, fit_quality_model(docs, spark.createDataFrame([], LABELS_SCHEMA))
            ),
            "score",
        )
        == []
    )


def test_held_out_accuracy_on_sample_data(spark, samples):
    data_dir = str(samples / "sf0.01")
    rows = (
        quality_classifier(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row.predicted == row.quality for row in rows if row.held_out]) >= 0.97
    )
