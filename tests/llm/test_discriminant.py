"""Test the quality classifier against the reference formula and on held-out documents."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from backthen.llm import discriminant, queries
from tests.llm.corpus import (
    DOCS,
    EDGE_CASE_TEXTS,
    as_documents,
    junk,
    prose,
    write_tables,
)
from tests.support import as_multiset

LABELS = "doc_id long, label int"


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(3)
    return [
        (n, (prose if n % 4 else junk)(rng, rng.randrange(30, 300))) for n in range(240)
    ]


@pytest.fixture(scope="module")
def measured(table, labelled):
    edge_cases = [(None, text) for text in EDGE_CASE_TEXTS] + [
        (-1, prose(random.Random(4), 200_000))
    ]
    docs = table(DOCS, labelled + edge_cases).withColumns(
        {"label": lit(0), "measured": lit("x")}
    )
    return discriminant.measure_documents(docs)


def test_scores_match_gaussian_posterior_with_covariance_shrinkage(table, measured):
    label_rows = [(n, int(n % 4 > 0)) for n in range(200)]
    dirty_rows = [(None, 1), (200, None), (201, 7), (999, 1), *label_rows[:9]]
    model = discriminant.fit_discriminant(
        measured, table(LABELS, label_rows + dirty_rows), 0.3, 0.6
    )
    scored = measured.withColumn("score", model.score(col("measured"))).toArrow()
    features = discriminant.build_features(scored["measured"].combine_chunks())
    labels = np.array(
        [dict(label_rows).get(n, -1) for n in scored["doc_id"].to_pylist()]
    )

    class_covs = [np.cov(features[labels == label].T, bias=True) for label in (0, 1)]
    shrinkage_target = np.diag(np.maximum(features[labels >= 0].var(axis=0), 1e-4))
    log_joints = []
    for label in (0, 1):
        covariance = (
            0.4
            * (
                0.7 * class_covs[label]
                + 0.3 * (class_covs[0] / 4 + class_covs[1] * 3 / 4)
            )
            + 0.6 * shrinkage_target
        )
        residuals = features - features[labels == label].mean(axis=0)
        mahalanobis_sq = (residuals * np.linalg.solve(covariance, residuals.T).T).sum(
            axis=1
        )
        log_prior = np.log((labels == label).sum() + 1)
        log_joints.append(
            log_prior - (mahalanobis_sq + np.linalg.slogdet(covariance)[1]) / 2
        )
    expected = np.exp(log_joints[1] - np.logaddexp(*log_joints))
    assert scored["score"].to_pylist() == pytest.approx(expected, rel=1e-6, abs=1e-300)


@pytest.mark.parametrize(("marks", "share"), [([], 1 / 2), ([(1, 1), (2, 1)], 3 / 4)])
def test_scores_fall_back_to_smoothed_prior_when_class_is_missing(
    table, measured, marks, share
):
    model = discriminant.fit_discriminant(measured, table(LABELS, marks))
    scores = measured.select(model.score(col("measured"))).collect()
    assert [score for (score,) in scores] == pytest.approx([share] * len(scores))


def test_filter_preserves_duplicate_rows_and_conflicting_columns(
    table, labelled, measured
):
    labels = table(LABELS, [(n, int(n % 4 > 0)) for n in range(200)])
    model = discriminant.fit_discriminant(measured, labels)
    held_out_rows = [(n, text, "mine") for n, text in labelled[200:]] * 2
    filtered_df = discriminant.filter_by_quality_score(
        table(f"{DOCS}, score string", held_out_rows), model, 0.3
    )
    assert as_multiset(filtered_df) == as_multiset(
        row for row in held_out_rows if row[0] % 4
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path, labelled):
    held_out_ids = {n for n, _ in labelled if zlib.crc32(str(n).encode()) % 5 == 0}
    results = []
    for flipped in (False, True):
        labels = [
            (n, int((n % 4 > 0) ^ (flipped and n in held_out_ids))) for n, _ in labelled
        ]
        folder = write_tables(tmp_path, documents=as_documents(labelled), labels=labels)
        results.append(sorted(queries.quality_scores(spark, folder).collect()))
    assert {row.doc_id for row in results[0] if row.held_out} == held_out_ids
    assert [r.score for r in results[0]] == pytest.approx(
        [r.score for r in results[1]], 1e-6, 0
    )


def test_held_out_accuracy_on_sample_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    labels = queries.read_table(spark, folder, "labels")
    predictions = (
        queries.quality_scores(spark, folder).filter("held_out").join(labels, "doc_id")
    )
    class_recalls = (
        predictions.groupBy("quality")
        .agg(expr("avg(int(predicted = quality))"))
        .collect()
    )
    assert len(class_recalls) == 2 and all(recall > 0.9 for _, recall in class_recalls)
