import random

import numpy as np
import pyarrow as pa
import pytest

from fundwright.llm import queries
from fundwright.llm.quality import MIN_VARIANCE, fit_quality
from fundwright.llm.text_statistics import STATISTICS, transformed_statistics
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose, run_sql
from tests.support import make_df, rows

LABELS_SCHEMA = "doc_id bigint, label int"


@pytest.fixture(scope="module")
def labelled():
    """Return (text, label) pairs of prose, with every fourth text corrupted and labelled 0."""
    rng = random.Random(1)
    texts = [generate_prose(rng, rng.randint(3, 30)) for _ in range(240)]
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text[:40] * 12,
    ]
    return [
        (rng.choice(corruptions)(t), 0) if n % 4 == 0 else (t, 1)
        for n, t in enumerate(texts)
    ]


def scores(model, texts):
    scored_df = documents(enumerate(texts)).select("doc_id", model.score().alias("own"))
    return [score for _, score in rows(scored_df)]


def test_statistics_match_hand_computed_values():
    features = transformed_statistics(
        pa.array(["", "Go go, é 42 #\nlast last\nlast last"])
    )
    assert not features[0].any()
    raw_stats = dict(
        zip(STATISTICS, [*np.expm1(features[1, :3]), *np.sin(features[1, 3:]) ** 2])
    )
    assert raw_stats == pytest.approx(
        dict(words=9, word_length=25 / 9, line_length=3)
        | dict(capitals=1 / 25, digits=2 / 25, stops=1 / 25, symbols=1 / 25)
        | dict(
            short_words=3 / 9,
            wordless_words=2 / 9,
            echoed_words=3 / 9,
            repeated_words=3 / 9,
        )
        | dict(repeated_phrases=1 / 7, repeated_lines=1 / 3)
    )


def test_fit_matches_reference_formula_and_generalizes_to_unseen_texts(labelled):
    texts, labels = zip(*labelled)
    labels_df = make_df(
        LABELS_SCHEMA,
        [*enumerate(labels[:160]), (170, None), (171, 7), (None, 1), (999, 0)],
    )
    model = fit_quality(documents(enumerate(texts)), labels_df, pooling=0.3, ridge=0.1)

    x = transformed_statistics(pa.array(texts))
    y = np.array(labels[:160])
    classes = [x[:160][y == label] for label in (0, 1)]
    pooled = (
        sum(len(samples) * np.cov(samples.T, bias=True) for samples in classes) / 160
    )
    for samples, fitted in zip(classes, (model.poor, model.good)):
        covariance = 0.9 * (0.7 * np.cov(samples.T, bias=True) + 0.3 * pooled)
        covariance += np.diag(0.1 * x[:160].var(axis=0) + MIN_VARIANCE)
        centered = x - samples.mean(axis=0)
        distances = np.einsum(
            "ni,ij,nj->n", centered, np.linalg.inv(covariance), centered
        )
        expected = (
            np.log((len(samples) + 1) / 162)
            - (distances + np.linalg.slogdet(covariance)[1]) / 2
        )
        assert fitted.log_density(x) == pytest.approx(expected, rel=1e-6)

    assert [round(score) for score in scores(model, texts[160:])] == list(labels[160:])
    edge_case_scores = scores(model, EDGE_CASE_TEXTS)
    assert edge_case_scores[:3] == [0, 0, 0] and all(
        0 <= score <= 1 for score in edge_case_scores
    )


def test_cross_validation_selects_the_better_ridge_value(labelled, monkeypatch):
    monkeypatch.setattr("fundwright.llm.quality.RIDGES", (1.0, 0.01))
    texts, labels = zip(*labelled)
    df = documents(enumerate(texts))
    labels_df = make_df(LABELS_SCHEMA, enumerate(labels))
    tuned, high_ridge, low_ridge = (
        fit_quality(df, labels_df, 0.5, r) for r in (None, 1.0, 0.01)
    )
    assert tuned.good.factor == pytest.approx(low_ridge.good.factor)
    assert tuned.good.factor != pytest.approx(high_ridge.good.factor)


@pytest.mark.parametrize("broadcast_rows", [1000, 0])
def test_hot_key_in_both_tables_is_weighted_without_join_explosion(
    labelled, as_if_large, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("fundwright.llm.frames.BROADCAST_ROWS", broadcast_rows)
    (texts, labels), n_copies = zip(*labelled[:40]), 20_000
    df = documents(
        [*enumerate(texts), (40, "unlabelled"), *[(41, "Once again.")] * n_copies]
    )
    model = fit_quality(
        df, make_df(LABELS_SCHEMA, [*enumerate(labels), *[(41, 1)] * n_copies])
    )
    x = transformed_statistics(pa.array([*texts, "Once again."]))
    assert model.good.mean == pytest.approx(
        np.average(x, axis=0, weights=[*labels, n_copies**2])
    )
    assert model.poor.mean == pytest.approx(x[:40:4].mean(axis=0))


def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing():
    df = documents([(1, "fine"), (1, "fine"), (2, None)])
    assert scores(
        fit_quality(df, make_df(LABELS_SCHEMA, [(1, 1)])), ["any"]
    ) == pytest.approx([0.75])
    untrained = fit_quality(documents([]), make_df(LABELS_SCHEMA))
    assert scores(untrained, ["any", None]) == [0.5, 0] and scores(untrained, []) == []


def test_quality_scores_query_is_accurate_on_held_out_documents(spark, data_folder):
    labels = run_sql(data_folder, "FROM labels").to_pandas()
    held_out = (
        queries.quality_scores(spark, data_folder)
        .where("held_out")
        .toPandas()
        .merge(labels)
    )
    for label in (0, 1):
        assert (held_out[held_out.quality == label].predicted == label).mean() >= 0.9
