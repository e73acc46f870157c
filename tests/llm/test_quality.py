"""Tests for the quality classifier: the discriminant formula and accuracy on synthetic documents."""

import numpy as np
import pytest

from tacitrec.llm.quality import RegularizationConfig, fit_discriminant, score_quality
from tests.builders import collect_sorted_rows, table
from tests.llm.corpus import make_documents, prose

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_low_quality_text(seed):
    text = prose(seed)
    return [
        text.upper().replace(" ", "!! "),
        text.replace(" ", "$$$ "),
        f"{text[:25]}\n" * 20,
    ][seed % 3]


def test_log_odds_match_regularized_gaussian_reference(spark):
    rng = np.random.default_rng(0)
    classes = [
        rng.normal(size=(count, 3)) @ rng.normal(size=(3, 3)) + count / 50
        for count in (39, 59)
    ]
    rows = [
        (point.tolist(), label)
        for label, points in enumerate(classes)
        for point in points
    ]
    model = fit_discriminant(
        table(spark, rows, "statistics array<double>, label int"),
        3,
        RegularizationConfig(0.3, 0.2, 0),
    )

    class_covs = [np.cov(points.T, bias=True) for points in classes]
    priors = [0.4, 0.6]
    test_points = np.eye(3)
    log_densities = []
    for points, class_cov, prior in zip(classes, class_covs, priors, strict=True):
        blended_cov = 0.7 * class_cov + 0.3 * (
            0.4 * class_covs[0] + 0.6 * class_covs[1]
        )
        regularized_cov = 0.8 * blended_cov + 0.2 * np.diag(
            np.vstack(classes).var(axis=0)
        )
        distances = [
            (offset := point - points.mean(axis=0))
            @ np.linalg.solve(regularized_cov, offset)
            for point in test_points
        ]
        log_densities.append(
            np.log(prior)
            - (np.linalg.slogdet(regularized_cov)[1] + np.array(distances)) / 2
        )
    np.testing.assert_allclose(
        model.log_odds(test_points), log_densities[1] - log_densities[0], rtol=1e-4
    )


def test_scores_unlabelled_and_edge_case_documents_with_noisy_labels(spark, any_limits):
    texts = [
        prose(n, 40 + n) if n % 4 else make_low_quality_text(n) for n in range(400)
    ]
    edge_cases = [
        (1000, None),
        (1001, ""),
        (1002, prose(0, 100_000)),
        (None, texts[1]),
        (1, texts[1]),
    ]
    labels = [(n, int(n % 4 > 0 or n in (0, 4, 8))) for n in range(300)]
    labels += [(1, 1), (2, None), (3, 7), (None, 1), (999, 0)]
    scored_rows = collect_sorted_rows(
        score_quality(
            make_documents(spark, [*enumerate(texts), *edge_cases]),
            table(spark, labels, LABELS_SCHEMA),
        )
    )
    scores = {doc_id: score for doc_id, _, score in scored_rows}
    assert len(scored_rows) == len(texts) + len(edge_cases) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert np.mean([(scores[n] >= 0.5) == (n % 4 > 0) for n in range(300, 400)]) >= 0.97
    assert scores[1000] == pytest.approx(scores[1001]) and scores[
        None
    ] == pytest.approx(scores[1])


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_falls_back_to_priors_when_a_class_is_missing(spark, labels, score):
    scored_df = score_quality(
        make_documents(
            spark, enumerate([prose(0), prose(1), make_low_quality_text(2)])
        ),
        table(spark, labels, LABELS_SCHEMA),
    )
    assert [row["score"] for row in scored_df.collect()] == pytest.approx([score] * 3)


def test_empty_input_returns_no_scores(spark):
    assert (
        score_quality(
            make_documents(spark, []), table(spark, [(1, 1)], LABELS_SCHEMA)
        ).collect()
        == []
    )
