from __future__ import annotations

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from spinbook.llm.discriminant import (
    FEATURE_NAMES,
    fit_discriminant,
    load_discriminant,
    save_discriminant,
    score_quality,
    compute_text_features,
    with_text_features,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    create_df,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
    split_words,
)

LABELLED_SCHEMA = "doc_id long, text string, quality int"


def generate_labelled_rows(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    # Corruptions used to generate low-quality examples.
    corruptions = [
        lambda text: text.replace(" ", "### "),
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: f"{text[:12]} " * 40,
    ]
    texts = [
        generate_text(rng, rng.randint(15, 300), rng.choice(list(SYLLABLES)))
        for _ in range(count)
    ]
    return [
        (n, text, 1) if n % 4 else (n, rng.choice(corruptions)(text), 0)
        for n, text in enumerate(texts)
    ]


def test_text_features_match_reference():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "Go GO go go 12, #3!\nx y\n\nx y\nx y?"
    ]
    for text, features in zip(
        texts,
        compute_text_features(pa.array(["not in the slice", *texts])[1:]),
        strict=True,
    ):
        words = split_words(text)
        lines = [line for line in text.split("\n") if line]
        bigrams = list(pairwise(words))
        expected_ratios = {
            "capitals": sum("A" <= character <= "Z" for character in text)
            / (len(text) + 20),
            "exclamations": (text.count("!") + text.count("?")) / (len(text) + 20),
            "repeated_words": (len(words) - len(set(words))) / (len(words) + 5),
            "commonest_word": (max(Counter(words).values(), default=1) - 1)
            / (len(words) + 5),
            "doubled_words": sum(first == second for first, second in bigrams)
            / (len(words) + 5),
            "repeated_pairs": (len(bigrams) - len(set(bigrams))) / (len(words) + 5),
            "repeated_lines": (len(lines) - len(set(lines))) / (text.count("\n") + 1),
        }
        features_by_name = dict(zip(FEATURE_NAMES, features, strict=True))
        assert {
            name: math.sin(features_by_name[name]) ** 2 for name in expected_ratios
        } == pytest.approx(expected_ratios)
        assert math.expm1(features_by_name["words"]) == pytest.approx(len(words))


def test_scores_match_regularized_qda_and_separate_classes_by_covariance(spark):
    rng = np.random.default_rng(0)
    num_features = len(FEATURE_NAMES)
    labels = np.arange(600) % 3 > 0
    samples = (
        rng.normal(size=(600, num_features))
        @ rng.normal(size=(num_features, num_features))
        * np.where(labels, 1, 5)[:, None]
    )
    features_df = create_df(
        spark,
        zip(samples.tolist(), labels.astype(int).tolist()),
        "statistics array<double>, quality int",
    )
    scored_rows = score_quality(
        features_df,
        fit_discriminant(features_df.repartition(3), pooling=0.05, shrinkage=0.02),
    ).collect()

    pooled_covariance = sum(
        np.cov(samples[labels == label].T, bias=True) * np.mean(labels == label)
        for label in (0, 1)
    )
    densities = []
    for class_samples in (samples[~labels], samples[labels]):
        covariance = 0.98 * (
            0.95 * np.cov(class_samples.T, bias=True) + 0.05 * pooled_covariance
        ) + 0.02 * np.diag(samples.var(axis=0))
        squared_distances = np.array(
            [
                deviation @ np.linalg.inv(covariance) @ deviation
                for deviation in samples - class_samples.mean(axis=0)
            ]
        )
        densities.append(
            (len(class_samples) + 1)
            * np.exp(-squared_distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )
    assert [row.score for row in scored_rows] == pytest.approx(
        densities[1] / sum(densities)
    )
    assert all(row.predicted == (row.score >= 0.7) for row in scored_rows)
    assert np.mean([row.predicted == row.quality for row in scored_rows]) >= 0.95


def test_holdout_accuracy_with_edge_cases_duplicates_and_conflicting_columns(spark):
    invalid_label_rows = [(None, "text", None), (900, None, 7)]
    model = fit_discriminant(
        with_text_features(
            create_df(
                spark,
                generate_labelled_rows(1, 300) + invalid_label_rows,
                LABELLED_SCHEMA,
            )
        )
    )
    edge_case_rows = [
        (None, text, None)
        for text in [*EDGE_CASE_TEXTS, generate_text(random.Random(3), 300_000)]
    ]
    docs_df = with_conflicting_columns(
        create_df(
            spark, generate_labelled_rows(2, 200) + edge_case_rows * 2, LABELLED_SCHEMA
        ),
        "statistics",
        "score",
        "label",
    )
    scored_df = score_quality(with_text_features(docs_df), model)
    assert "Exchange" not in get_executed_plan(scored_df)
    rows = scored_df.drop("text").collect()
    assert np.mean([row.predicted == row.quality for row in rows[:200]]) >= 0.99
    scores = [row.score for row in rows[200:]]
    assert all(0 <= score <= 1 for score in scores) and scores[0] == pytest.approx(
        scores[1]
    )
    assert scores[: len(edge_case_rows)] == pytest.approx(
        scores[len(edge_case_rows) :]
    ) and {row.label for row in rows} == {"mine"}


def test_score_falls_back_to_prior_when_a_class_is_missing(spark):
    docs_df = with_text_features(
        create_df(
            spark,
            [(1, "some words", 1), (2, None, 1), (3, "### ###", None)],
            LABELLED_SCHEMA,
        )
    )
    assert [
        row.score for row in score_quality(docs_df, fit_discriminant(docs_df)).collect()
    ] == pytest.approx([0.75] * 3)
    empty_model = fit_discriminant(docs_df.limit(0))
    assert {
        (row.score, row.predicted)
        for row in score_quality(docs_df, empty_model, 0.5).collect()
    } == {(0.5, 1)}
    assert (
        score_quality(
            with_text_features(create_df(spark, [], LABELLED_SCHEMA)), empty_model
        ).collect()
        == []
    )


def test_saved_model_reproduces_scores_on_unlabelled_corpus(spark, tmp_path):
    model = fit_discriminant(
        with_text_features(
            create_df(spark, generate_labelled_rows(4, 80), LABELLED_SCHEMA)
        )
    )
    save_discriminant(spark, model, f"{tmp_path}/model.json")
    docs_df = with_text_features(
        create_df(spark, generate_labelled_rows(5, 20), LABELLED_SCHEMA).drop("quality")
    )
    loaded_model = load_discriminant(spark, f"{tmp_path}/model.json")
    assert (
        score_quality(docs_df, loaded_model).collect()
        == score_quality(docs_df, model).collect()
    )

    (tmp_path / "other.json").write_text(
        (tmp_path / "model.json").read_text().replace("capitals", "vowels")
    )
    with pytest.raises(ValueError, match="other statistics"):
        load_discriminant(spark, f"{tmp_path}/other.json")
    with pytest.raises(FileNotFoundError):
        load_discriminant(spark, f"{tmp_path}/absent.json")
