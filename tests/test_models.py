"""Tests for model quality on holdout data and for data leakage."""

from __future__ import annotations

import random
from datetime import date, datetime

import numpy as np
import pandas as pd
from spinbook.operators import models
from spinbook.plans import books, books_sql, cohorts, experiments
from spinbook.sources.tables import read_table
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.samples import random_feed, table, write_tables


def compute_holdout_auc(scored_pdf: pd.DataFrame, label_col: str) -> float:
    assert scored_pdf.probability.between(0, 1).all()
    test_pdf = scored_pdf[(scored_pdf.split == "test") & scored_pdf[label_col].notna()]
    is_positive = test_pdf[label_col].astype(bool)
    return (
        test_pdf.probability.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2
    ) / (~is_positive).sum()


def test_day3_return_model_beats_random_baseline(spark, data_root):
    assert (
        compute_holdout_auc(
            cohorts.predict_day3_return(spark, f"{data_root}/sf0.1").toPandas(),
            "returned",
        )
        >= 0.62
    )


def test_future_holdout_logins_do_not_leak_into_return_predictions(spark, data_root):
    logins_df = read_table(spark, f"{data_root}/sf0.01", "player_logins")
    split_date = date(2024, 2, 1)
    scored_df = models.day3_return(logins_df, split_date)
    holdout_df = scored_df.where("split = 'test'").selectExpr(
        "id", "date_add(install_day, 3) AS day"
    )
    future_df = holdout_df.selectExpr(
        "id", "CAST(day AS TIMESTAMP_NTZ) AS login_date", "99 AS revenue"
    )
    rescored_df = models.day3_return(
        logins_df.unionByName(future_df, allowMissingColumns=True), split_date
    )
    assert dict(rescored_df.select("id", "probability").collect()) == dict(
        scored_df.select("id", "probability").collect()
    )


def test_day30_revenue_model_beats_mean_baseline(spark, data_root):
    scored_pdf = cohorts.predict_day30_revenue(spark, f"{data_root}/sf0.1").toPandas()
    assert np.isfinite(scored_pdf.predicted_d30).all()
    labelled_pdf = scored_pdf.dropna(subset="revenue_d30").astype(
        {"revenue_d30": float}
    )
    train_pdf = labelled_pdf[labelled_pdf.split == "train"]
    test_pdf = labelled_pdf[labelled_pdf.split == "test"]
    baseline_mse = ((test_pdf.revenue_d30 - train_pdf.revenue_d30.mean()) ** 2).mean()
    assert (
        (test_pdf.revenue_d30 - test_pdf.predicted_d30) ** 2
    ).mean() <= 0.8 * baseline_mse


def test_future_holdout_revenue_does_not_leak_into_revenue_predictions(
    spark, data_root
):
    logins_df = read_table(spark, f"{data_root}/sf0.01", "player_logins")
    split_date = date(2024, 1, 15)
    scored_df = models.day30_revenue(logins_df, split_date)
    holdout_df = scored_df.where("split = 'test' AND revenue_d30 IS NOT NULL")
    future_df = holdout_df.selectExpr(
        "id",
        "CAST(date_add(install_day, 8) AS TIMESTAMP_NTZ) AS login_date",
        "999 AS revenue",
    )
    rescored_df = models.day30_revenue(
        logins_df.unionByName(future_df, allowMissingColumns=True), split_date
    )
    assert_same_rows(
        rescored_df.select("id", "predicted_d30"),
        scored_df.select("id", "predicted_d30"),
    )


def test_players_are_scored_with_empty_training_set(spark):
    install_ts = datetime(2024, 3, 1)
    rows = [
        {
            "id": 1,
            "install_date": install_ts,
            "login_date": datetime(2024, 3, 4),
            "revenue": 2,
        },
        {"id": 2},
    ]
    logins_df = table(spark, "player_logins", rows)
    assert_same_rows(
        models.day3_return(logins_df, date(2024, 1, 1)),
        [(1, install_ts.date(), "test", True, 0.5)],
    )
    assert_same_rows(
        models.day30_revenue(logins_df, date(2024, 1, 1)),
        [(1, install_ts.date(), "test", 2, None, 2.0)],
    )


def test_mid_move_model_beats_random_baseline(spark, data_root):
    assert (
        compute_holdout_auc(
            books.predict_mid_move(spark, f"{data_root}/sf0.1").toPandas(), "moved_up"
        )
        >= 0.54
    )


def test_mid_moves_are_labelled_by_next_quote(spark, tmp_path):
    feed, book_rows = random_feed(seed=5)
    data_dir = write_tables(tmp_path, l3_feed=feed, books=book_rows)
    assert_matches_sql(
        books.predict_mid_move(spark, data_dir).drop("probability"),
        books_sql.MID_MOVES,
        data_dir,
    )


def test_player_segments_converge_to_compact_clusters(spark, data_root):
    players_pdf = experiments.player_segments(spark, f"{data_root}/sf0.01").toPandas()
    features = np.log1p(players_pdf[["spins", "mean_wager", "spend"]])
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(players_pdf.segment).mean()
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (sq_distances.argmin(axis=1) == players_pdf.segment).mean() >= 0.97
    assert (
        sq_distances[np.arange(len(players_pdf)), players_pdf.segment].sum()
        <= (features.to_numpy() ** 2).sum() / 2
    )
