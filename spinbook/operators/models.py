"""Small predictive models, fitted with Spark MLlib.

The train/test split is by time, so a model is always tested on data later than its training data. The linear
models score rows with a plain column expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinbook.frames import (
    UNBOUNDED_FRAME,
    with_columns,
    over,
    scalar_aggregate,
    select_columns,
    aggregate_by,
)
from spinbook.operators.chunked import with_lag_lead
from spinbook.operators.cohorts import build_player_activity
from spinbook.operators.experiments import METRICS
from spinbook.operators.market import MID_PRICE_SQL, with_sequence_chunks
from spinbook.operators.sequencing import SEQUENCE_ORDERING
from spinbook.workspace import materialize

# A mid price change must exceed this to count as a move. It is above the rounding error of adding two prices.
MIN_MID_MOVE = 0.000001
# First-week revenue, in dollars, at which a forecast is assumed to be twice as uncertain as for a non-payer.
TYPICAL_SPEND = 20
# Candidate exponents for first-week revenue. One in VALIDATION_MODULUS training players is held out to pick the best.
SPEND_POWERS = (0.25, 0.5, 0.75, 1.0)
VALIDATION_MODULUS = 3


def day3_return(logins: DataFrame, test_from: date) -> DataFrame:
    """Predict the ``probability`` that each player logs in on day 3 from their activity on days 0 to 2.

    The model is trained on players who installed before ``test_from``. ``returned`` is the observed outcome, or null
    if the data ends before the player's day 3.
    """
    features = {
        **{
            f"on_day_{age}": f"int(bool_or(age = {age} AND logins > 0))"
            for age in range(3)
        },
        "spend_band": "round(log1p(greatest(sum(revenue) FILTER (WHERE age BETWEEN 0 AND 2), 0)))",
    }
    players = _build_player_examples(
        logins, test_from, 3, "bool_or(age = 3 AND logins > 0)", **features
    )
    probability = _fit_logistic_model(players, list(features))
    return select_columns(
        players, "id", "install_day", "split", returned="label", probability=probability
    )


def day30_revenue(logins: DataFrame, test_from: date) -> DataFrame:
    """Predict each player's revenue through day 30 (``predicted_d30``) from their activity on days 0 to 7.

    First-week revenue is known, so only the remainder is modelled, from the player's spend and their active days late
    in that week. Errors grow with spend, so high spenders are down-weighted to keep any one account from dominating
    the fit. The spend exponent is tuned on a validation split of the training players, never on the test set.
    ``revenue_d30`` is the observed revenue, or null if the data ends before day 30.
    """

    def cumulative_revenue_sql(age: int) -> str:
        return f"coalesce(sum(revenue) FILTER (WHERE age BETWEEN 0 AND {age}), 0)"

    features = {
        "revenue_d7": cumulative_revenue_sql(7),
        "late_days": "count_if(age BETWEEN 4 AND 7 AND logins > 0)",
    }
    players = _build_player_examples(
        logins, test_from, 30, cumulative_revenue_sql(30), **features
    )
    train_df = with_columns(
        _filter_training_rows(players),
        label="double(label - revenue_d7)",
        weight=f"pow(1 + abs(revenue_d7) / {TYPICAL_SPEND}, -2)",
        validates=f"pmod(xxhash64(id), {VALIDATION_MODULUS}) = 0",
    )
    candidate_predictions = [
        _fit_revenue_model(train_df.where("NOT validates"), power)
        for power in SPEND_POWERS
    ]
    squared_errors = (
        F.coalesce(F.sum((F.col("label") - prediction) ** 2), F.lit(0.0))
        for prediction in candidate_predictions
    )
    _, best_power = min(
        zip(train_df.where("validates").select(*squared_errors).first(), SPEND_POWERS)
    )
    remaining_revenue = _fit_revenue_model(train_df, best_power)
    predicted = F.col("revenue_d7").cast("double") + remaining_revenue
    return select_columns(
        players,
        "id",
        "install_day",
        "split",
        "revenue_d7",
        revenue_d30="label",
        predicted_d30=predicted,
    )


def mid_move(
    quotes: DataFrame, test_from: datetime, row_count: int | None = None
) -> DataFrame:
    """Predict, for each quote, the ``probability`` that the next mid price move is upward.

    The features are the bid/ask size imbalance, the last move and whether the book is crossed. ``moved_up`` is the
    observed direction at the next quote, or null if the mid is unchanged or there is no next quote. ``row_count`` is
    an estimate of the number of quotes, used to keep partition sizes bounded.
    """

    def direction_sql(change: str) -> str:
        return f"CASE WHEN {change} > {MIN_MID_MOVE} THEN 1 WHEN {change} < -{MIN_MID_MOVE} THEN -1 END"

    last_move = f"coalesce({direction_sql(f'{MID_PRICE_SQL} - last_mid')}, 0)"
    total_size = "abs(double(bid_size)) + abs(double(ask_size))"
    features = {
        "imbalance": f"round((double(bid_size) - ask_size) / ({total_size}), 1)",
        "last_move": last_move,
        "crossing_move": f"if(bid_price >= ask_price, {last_move}, 0)",
    }
    chunked = with_sequence_chunks(quotes, row_count=row_count)
    examples = select_columns(
        with_lag_lead(
            chunked,
            SEQUENCE_ORDERING,
            {"last_mid": MID_PRICE_SQL},
            {"next_mid": MID_PRICE_SQL},
            row_count,
        ),
        "book_id",
        "seq_num",
        split=f"if(event_time < TIMESTAMP_NTZ '{test_from}', 'train', 'test')",
        label=f"{direction_sql(f'next_mid - {MID_PRICE_SQL}')} = 1",
        **features,
    )
    examples = materialize(examples, "quote-examples")
    probability = _fit_logistic_model(examples, list(features))
    return select_columns(
        examples,
        "book_id",
        "seq_num",
        "split",
        moved_up="label",
        probability=probability,
    )


def player_segments(
    players: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster an experiment's players with k-means on the standardized logarithms of their mean metrics.

    Rows with a missing, negative or infinite metric are excluded.
    """
    valid_condition = " AND ".join(
        [
            "player_id IS NOT NULL",
            *(f"{m} >= 0 AND {m} < double('inf')" for m in METRICS),
        ]
    )
    means = materialize(
        aggregate_by(
            players.where(valid_condition),
            ["player_id"],
            **{m: f"avg({m})" for m in METRICS},
        ),
        "players",
    )
    scaling_stats = aggregate_by(
        means,
        [],
        **{m: f"struct(avg(log1p({m})), stddev_pop(log1p({m})))" for m in METRICS},
    ).first()
    if scaling_stats[0][0] is None:
        return with_columns(means, segment="0")

    scaled_features = [
        (F.log1p(metric) - mean) / (std or float("inf"))
        for metric, (mean, std) in zip(METRICS, scaling_stats)
    ]
    features_df = with_columns(
        means, features=array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=0.005, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def _build_player_examples(
    logins: DataFrame, test_from: date, label_age: int, label: str, **columns: str
) -> DataFrame:
    """Build one example per player by aggregating their daily activity, where ``age`` is days since first install."""
    activity = build_player_activity(logins.where("id IS NOT NULL"))
    with_install_day = with_columns(
        activity,
        install_day=f"min(if(install_rows > 0, day, NULL)) {over(['id'], 'day', UNBOUNDED_FRAME)}",
    )
    with_age = with_columns(with_install_day, age="datediff(day, install_day)").where(
        "age >= 0"
    )
    is_label_observed = F.date_add("install_day", label_age) <= scalar_aggregate(
        logins, "CAST(max(login_date) AS DATE)"
    )
    players = with_columns(
        aggregate_by(with_age, ["id", "install_day"], label=label, **columns),
        split=f"if(install_day < DATE '{test_from}', 'train', 'test')",
        label=F.when(is_label_observed, F.col("label")),
    )
    return materialize(players, "player-examples")


def _filter_training_rows(examples: DataFrame) -> DataFrame:
    return examples.where("split = 'train' AND label IS NOT NULL")


def _fit_revenue_model(train_df: DataFrame, power: float) -> Column:
    """Fit a weighted linear model of ``label`` on ``late_days`` and its interaction with spend raised to ``power``."""
    if train_df.where("label != 0").isEmpty():
        return F.lit(0.0)
    features = ["late_days", f"pow(greatest(revenue_d7, 0), {power}) * late_days"]
    regression = LinearRegression(weightCol="weight", regParam=0.01, solver="normal")
    return _linear_score(
        regression.fit(with_columns(train_df, features=_assemble_features(features))),
        features,
    )


def _fit_logistic_model(examples: DataFrame, features: Sequence[str]) -> Column:
    """Fit a logistic regression of ``label`` on low-cardinality features.

    Identical examples are aggregated into one weighted row. There are at most a few hundred feature combinations,
    so the data is scanned once and the cost per iteration is independent of the input size.
    """
    weighted_examples = aggregate_by(
        _filter_training_rows(examples), [*features, "label"], weight="double(count(*))"
    )
    weighted_examples = materialize(
        weighted_examples.repartition(1).sortWithinPartitions(*features, "label"),
        "patterns",
    )
    positives, total = weighted_examples.selectExpr(
        "coalesce(sum(weight * int(label)), 0)", "coalesce(sum(weight), 0)"
    ).first()
    if positives in (0, total):
        return F.lit((positives + 1) / (total + 2))

    train_df = select_columns(
        weighted_examples,
        "weight",
        features=_assemble_features(features),
        label="double(label)",
    )
    model = LogisticRegression(weightCol="weight", regParam=0.001, tol=1e-4).fit(
        train_df
    )
    return 1 / (1 + F.exp(-_linear_score(model, features)))


def _assemble_features(features: Sequence[str]) -> Column:
    return array_to_vector(F.array(*map(F.expr, features)).cast("array<double>"))


def _linear_score(model, features: Sequence[str]) -> Column:
    terms = (
        F.expr(feature) * float(weight)
        for feature, weight in zip(features, model.coefficients.toArray())
    )
    return sum(terms, F.lit(model.intercept))
