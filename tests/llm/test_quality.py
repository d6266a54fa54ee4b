from math import log

import numpy as np
import pytest

from tallyloom.llm.quality import (
    RIDGE_PENALTY,
    fit_quality_model,
    pool_adjacent_violators,
    score_quality,
)
from tallyloom.llm.text_statistics import STATISTIC_NAMES, text_statistics
from tests.llm.corpora import assert_rows, prose, table

LABELS_SCHEMA = "doc_id bigint, quality int"

# Synthetic corruptions used to generate low-quality test documents.
TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", "### "),
    lambda text: (text.split()[0] + " ") * 80,
]


def make_labelled_documents(ids):
    texts = ((i, prose(30 + i % 200, i)) for i in ids)
    rows = [(i, text if i % 4 else TEXT_CORRUPTIONS[i % 3](text)) for i, text in texts]
    return rows, [(i, int(i % 4 > 0)) for i in ids]


@pytest.fixture(scope="module")
def model(spark):
    rows, labels = make_labelled_documents(range(300))
    edge_case_labels = [(None, 1), (1, None), (2, 7), (10**6, 0), labels[3]]
    return fit_quality_model(
        table(spark, rows), table(spark, labels + edge_case_labels, LABELS_SCHEMA)
    )


def test_held_out_accuracy(spark, model):
    rows, labels = make_labelled_documents(range(1000, 1200))
    assert_rows(
        score_quality(table(spark, rows), model).select("doc_id", "predicted"), labels
    )


def test_weights_match_ridge_solution_and_features_approximate_rbf_kernel(spark, model):
    rows, labels = make_labelled_documents(range(300))
    statistics = (
        table(spark, rows).select(text_statistics("text")).toArrow()[0].combine_chunks()
    )
    ((_, z),) = model.features.batches(statistics)
    targets = np.array(labels)[:, 1] - 0.75
    ridge_weights = np.linalg.solve(
        z.T @ z + RIDGE_PENALTY * np.eye(z.shape[1]), z.T @ targets
    )
    assert model.weights == pytest.approx(ridge_weights, abs=1e-8)

    x = np.array(statistics.to_pylist())
    x /= np.maximum(x.std(axis=0), 0.05) * np.sqrt(x.shape[1])
    kernel = np.exp(-((x[:, None] - x) ** 2).sum(axis=2) / 2)
    assert np.abs(z @ z.T - kernel).mean() < 0.05


def test_scores_match_reference_with_leave_one_out_calibration(spark):
    rows, labels = make_labelled_documents(range(70))
    labels = [(i, label ^ (i % 7 == 0)) for i, label in labels]
    documents_df = table(spark, rows + make_labelled_documents(range(500, 560))[0])
    model = fit_quality_model(documents_df, table(spark, labels, LABELS_SCHEMA))
    scored_df = score_quality(documents_df, model).select(
        "doc_id", text_statistics("text"), "score"
    )
    _, x, scores = map(np.array, zip(*sorted(scored_df.collect())))
    y = np.array(labels)[:, 1]
    train_idx = np.arange(len(labels))

    # Dual-form ridge regression, with the kernel built from the model's random Fourier frequencies.
    x = x / np.maximum(x[train_idx].std(axis=0), 0.05) / np.sqrt(x.shape[1])
    frequencies = np.random.default_rng(0).standard_normal((x.shape[1], 128))
    kernel = np.cos((x[:, None] - x) @ frequencies).mean(axis=2)

    def fit_predict(fit_idx):
        system = kernel[np.ix_(fit_idx, fit_idx)] + RIDGE_PENALTY * np.eye(len(fit_idx))
        return (
            y.mean()
            + kernel[:, fit_idx] @ np.linalg.lstsq(system, y[fit_idx] - y.mean())[0]
        )

    loo_scores = np.array([fit_predict(np.delete(train_idx, i))[i] for i in train_idx])
    bins = np.floor(loo_scores * 1000)

    # Compute isotonic regression with the max-min formula.
    def compute_isotonic_level(bin_id):
        def positive_rate(low, high):
            return y[(bins >= low) & (bins <= high)].mean()

        upper_bins = np.unique(bins[bins >= bin_id])
        return max(
            min(positive_rate(low, high) for high in upper_bins)
            for low in np.unique(bins[bins <= bin_id])
        )

    levels = np.array([compute_isotonic_level(bin_id) for bin_id in bins])
    curve = [(loo_scores[levels == level].mean(), level) for level in np.unique(levels)]
    assert len(curve) > 2
    assert scores == pytest.approx(
        np.interp(fit_predict(train_idx), *zip(*curve)), abs=1e-6
    )


def test_edge_case_scores_are_in_range_and_depend_only_on_text(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, prose(200_000, 0)),
        (5, "a b"),
        (None, "a b"),
    ]
    scored_rows = score_quality(table(spark, rows * 2), model).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == 12 and all(0 <= row.score <= 1 for row in scored_rows)
    assert scores[1] == scores[2] and scores[5] == scores[None]


def test_statistics_for_short_text(spark):
    df = table(
        spark, [(1, "ab"), (2, "ab C. ab C.\n#1 ab"), (3, None), (4, "ab")]
    ).coalesce(1)
    _, text_stats, null_stats, _ = (
        row[0] for row in df.select(text_statistics("text")).collect()
    )
    expected_ratios = [
        8 / 12,
        2 / 8,
        1 / 12,
        1 / 12,
        2 / 6,
        0,
        0,
        3 / 6,
        3 / 6,
        1 / 6,
        0,
    ]
    assert text_stats == pytest.approx([log(7), log(3), log(4), *expected_ratios])
    assert null_stats == [0] * len(STATISTIC_NAMES)


def test_isotonic_regression_pools_adjacent_violators():
    scores, positive_rates = pool_adjacent_violators(
        [(1, 0, 0), (1, 1, 1), (3, 6, 1), (2, 6, 2)]
    )
    assert (scores.tolist(), positive_rates.tolist()) == ([0, 1.75, 3], [0, 0.5, 1])


def test_empty_labels_or_documents(spark, model):
    documents_df = table(spark, [(1, "a")])
    untrained_model = fit_quality_model(documents_df, table(spark, [], LABELS_SCHEMA))
    assert_rows(
        score_quality(documents_df, untrained_model).select("score", "predicted"),
        [(0.5, 1)],
    )
    assert_rows(score_quality(table(spark, []), model), [])
