"""Text quality classification using regularized quadratic discriminant analysis (Friedman, 1989).

Each text is reduced to a few features, transformed to be approximately normal. Each class is modelled as a Gaussian
whose covariance is shrunk towards the pooled covariance and a diagonal matrix. The log-odds are the difference between
the two log-densities, each based on a Mahalanobis distance that uses the class's precomputed Cholesky factor.

Fitting needs only sums and sums of products, so it uses all labelled rows and shuffles a few hundred values per task.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinbook.llm.batches import MEGABYTE, map_texts, split_words, to_byte_buffer
from spinbook.llm.columns import expand_struct
from spinbook.sources import files

# Characters are classified by their first UTF-8 byte. Non-ASCII characters count as lowercase letters, except for
# the general punctuation and symbol blocks (E2) and emoji (F0).
_CHAR_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "line_ends": b"\n",
    "stops": b".,;:",
    "exclamations": b"!?",
    "symbols": bytes(set(string.punctuation.encode()) - set(b".,;:!?'\"-()"))
    + b"\xe2\xf0",
    "small_letters": string.ascii_lowercase.encode()
    + bytes(set(range(0xC2, 0xF0)) - {0xE2}),
    "continuation_bytes": bytes(range(0x80, 0xC0)),
}
_BYTE_TO_CHAR_CLASS = np.array(
    [
        [*(byte in class_bytes for class_bytes in _CHAR_CLASSES.values()), True].index(
            True
        )
        for byte in range(256)
    ]
)

# Size features are log-transformed. Ratio features use the arcsine square root transform to stabilize variance.
SIZE_FEATURES = ("words", "characters_per_word")
RATIO_FEATURES = (
    *list(_CHAR_CLASSES)[:-1],
    "repeated_words",
    "commonest_word",
    "doubled_words",
    "repeated_pairs",
    "repeated_lines",
)
FEATURE_NAMES = (*SIZE_FEATURES, *RATIO_FEATURES)

_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class Gaussian:
    """The multivariate Gaussian for one class.

    ``whitener`` is the inverse Cholesky factor of the covariance. ``log_scale`` includes the class prior.
    """

    mean: np.ndarray
    whitener: np.ndarray
    log_scale: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> Gaussian:
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        return (
            self.log_scale
            - np.square((features - self.mean) @ self.whitener.T).sum(axis=1) / 2
        )


@dataclass(frozen=True)
class DiscriminantModel:
    bad: Gaussian
    good: Gaussian

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float, shrinkage: float
    ) -> DiscriminantModel:
        """Build a model from ``moments``, the per-class sums of the outer product of (1, features) with itself."""
        count, overall_mean, overall_scatter = _center_moments(moments.sum(axis=0))
        class_stats = [_center_moments(class_moments) for class_moments in moments]
        pooled = sum(scatter for _, _, scatter in class_stats) / max(count, 1)
        diagonal = np.diag(
            np.maximum(np.diag(overall_scatter) / max(count, 1), _MIN_VARIANCE)
        )

        def fit_gaussian(
            n_rows: float, mean: np.ndarray, scatter: np.ndarray
        ) -> Gaussian:
            blended = (1 - pooling) * (
                scatter / n_rows if n_rows else pooled
            ) + pooling * pooled
            covariance = (1 - shrinkage) * blended + shrinkage * diagonal
            return Gaussian.of(
                mean if n_rows else overall_mean, covariance, (n_rows + 1) / (count + 2)
            )

        return cls(*(fit_gaussian(*stats) for stats in class_stats))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return self.good.log_density(features) - self.bad.log_density(features)


def with_text_features(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add a ``statistics`` array with the features of each full text, in :data:`FEATURE_NAMES` order, without a shuffle.

    Null and empty texts produce zeros. Duplicate rows are preserved, and empty input returns no rows. Task memory is
    about 40 times the size of the task's longest text.
    """

    def extract_features(texts: pa.StringArray) -> list[pa.Array]:
        return [
            pa.FixedSizeListArray.from_arrays(
                compute_text_features(texts).ravel(), len(FEATURE_NAMES)
            )
        ]

    return expand_struct(
        docs,
        map_texts(text_column, extract_features, "statistics array<double>", MEGABYTE),
    )


def fit_discriminant(
    labelled_df: DataFrame,
    label_column: str = "quality",
    pooling: float = 0.5,
    shrinkage: float = 0.1,
) -> DiscriminantModel:
    """Fit a model on the ``statistics`` column of all rows labelled 0 or 1, including duplicates.

    Each class covariance is blended with the pooled covariance (weight ``pooling``), then with the overall variances
    (weight ``shrinkage``) to keep it invertible. Class priors use add-one smoothing. If either class is missing, every
    text scores the prior, which is 0.5 for empty input.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("The pooling must lie in [0, 1] and the shrinkage in (0, 1]")
    shape = (2, len(FEATURE_NAMES) + 1, len(FEATURE_NAMES) + 1)

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros(shape)
        for batch in batches:
            features, labels = (
                np.insert(_to_feature_matrix(batch["statistics"]), 0, 1, axis=1),
                batch["label"].to_numpy(),
            )
            moments += [
                features[labels == label].T @ features[labels == label]
                for label in (0, 1)
            ]
        yield pa.record_batch(
            {"cell": np.arange(moments.size), "total": moments.ravel()}
        )

    train_df = labelled_df.where(
        F.col(label_column).isin(0, 1) & F.col("statistics").isNotNull()
    )
    train_df = train_df.select(
        "statistics", F.col(label_column).cast("int").alias("label")
    )
    moments = np.zeros(shape)
    for cell, total in (
        train_df.mapInArrow(accumulate_moments, "cell long, total double")
        .groupBy("cell")
        .sum("total")
        .collect()
    ):
        moments.flat[cell] = total
    return DiscriminantModel.from_moments(moments, pooling, shrinkage)


def score_quality(
    features_df: DataFrame, model: DiscriminantModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``, otherwise 0).

    Expects the output of :func:`with_text_features`, so null and empty texts are scored too. Does not shuffle. The
    added ``log_odds`` column can rank texts whose scores have rounded to 0 or 1.
    """

    def predict_log_odds(batch: pa.Array) -> pa.Array:
        return pa.array(model.log_odds(_to_feature_matrix(batch)))

    scored = expand_struct(
        features_df,
        F.struct(
            F.arrow_udf(predict_log_odds, "double")("statistics").alias("log_odds")
        ),
    )
    scored = scored.withColumn("score", 1 / (1 + F.exp(-F.col("log_odds"))))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def save_discriminant(spark: SparkSession, model: DiscriminantModel, path: str) -> None:
    """Write a model and its Cholesky factors to a new JSON file, for scoring an unlabelled corpus."""
    classes = {
        label: {
            name: np.asarray(value).tolist() for name, value in vars(gaussian).items()
        }
        for label, gaussian in vars(model).items()
    }
    files.write_json(spark, path, {"statistics": FEATURE_NAMES, "classes": classes})


def load_discriminant(spark: SparkSession, path: str) -> DiscriminantModel:
    """A saved model, which gives the same scores to the last bit. One fitted on other statistics is refused."""
    if (saved := files.read_json(spark, path)) is None:
        raise FileNotFoundError(path)
    if tuple(saved["statistics"]) != FEATURE_NAMES:
        raise ValueError(
            f"{path} was fitted on other statistics: {saved['statistics']}"
        )
    bad, good = (saved["classes"][label] for label in ("bad", "good"))
    return DiscriminantModel(
        *(
            Gaussian(np.array(c["mean"]), np.array(c["whitener"]), c["log_scale"])
            for c in (bad, good)
        )
    )


def compute_text_features(texts: pa.StringArray) -> np.ndarray:
    """Return one row of transformed features per text, in :data:`FEATURE_NAMES` order."""
    data, offsets = to_byte_buffer(texts)
    row_ids = np.arange(len(texts))
    n_classes = len(_CHAR_CLASSES) + 1
    bin_ids = (
        np.repeat(row_ids * n_classes, np.diff(offsets)) + _BYTE_TO_CHAR_CLASS[data]
    )
    *class_counts, continuation_bytes, _ = (
        np.bincount(bin_ids, minlength=len(texts) * n_classes).reshape(-1, n_classes).T
    )
    n_chars = np.diff(offsets) - continuation_bytes

    vocabulary, word_ids, word_offsets = split_words(texts)
    n_words = np.diff(word_offsets)
    word_rows = np.repeat(row_ids, n_words)
    bigram_starts = np.flatnonzero(word_rows[1:] == word_rows[:-1])
    bigrams = (
        word_ids[bigram_starts].astype(np.int64) * len(vocabulary)
        + word_ids[bigram_starts + 1]
    )
    adjacent_repeats = np.bincount(
        word_rows[bigram_starts],
        word_ids[bigram_starts] == word_ids[bigram_starts + 1],
        len(texts),
    )
    repeat_counts = [
        *_count_repeats(word_rows, word_ids, len(texts)),
        adjacent_repeats,
        _count_repeats(word_rows[bigram_starts], bigrams, len(texts))[0],
    ]

    lines = pc.split_pattern(texts, "\n")
    non_empty = pc.binary_length(lines.values).to_numpy() > 0
    line_rows = pc.list_parent_indices(lines).to_numpy()
    line_ids = lines.values.dictionary_encode().indices.to_numpy()
    repeated_lines, _ = _count_repeats(
        line_rows[non_empty], line_ids[non_empty], len(texts)
    )

    # Smooth the denominators to avoid extreme ratios for very short texts.
    ratios = [
        *(count / (n_chars + 20) for count in class_counts),
        *(count / (n_words + 5) for count in repeat_counts),
        repeated_lines / pc.list_value_length(lines).to_numpy(),
    ]
    sizes = [n_words, n_chars / np.maximum(n_words, 1)]
    return np.column_stack([*np.log1p(sizes), *np.arcsin(np.sqrt(ratios))])


def _count_repeats(
    row_ids: np.ndarray, values: np.ndarray, row_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count duplicates per row, both in total and for the most frequent value. First occurrences are not counted."""
    stride = int(values.max(initial=0)) + 1
    unique_keys, counts = np.unique(row_ids * stride + values, return_counts=True)
    max_repeats = np.zeros(row_count, np.int64)
    np.maximum.at(max_repeats, unique_keys // stride, counts - 1)
    return np.bincount(unique_keys // stride, counts - 1, row_count), max_repeats


def _center_moments(moments: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Convert raw moments to the count, mean and centered scatter matrix."""
    count = moments[0, 0]
    mean = moments[0, 1:] / max(moments[0, 0], 1)
    return count, mean, moments[1:, 1:] - count * np.outer(mean, mean)


def _to_feature_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), len(FEATURE_NAMES))
