"""Language identification by sparse multinomial logistic regression on TF-IDF weighted character n-grams.

Weights are trained with follow-the-regularized-leader (FTRL) and an elastic-net penalty (McMahan et al., "Ad click
prediction", 2013), and probabilities are calibrated with temperature scaling (Guo et al., 2017). Document frequencies
are computed over all labelled documents; only the classifier is fitted on a bounded sample.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinbook.llm.batches import MEGABYTE, map_texts, iter_slices
from spinbook.llm.columns import expand_struct
from spinbook.llm.sampling import balanced_sample
from spinbook.sources import files

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18
NUM_FEATURES = 1 << FEATURE_BITS
# Hold out every Nth sampled document of each language for calibration.
CALIBRATION_INTERVAL = 5

_SLICE_BYTES = MEGABYTE // 4
_SPACE = 0x20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

Example = tuple[np.ndarray, np.ndarray, int]


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``sample_rows`` caps the sample size and is split evenly across languages."""

    sample_rows: int = 4000
    epochs: int = 3
    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.002
    l2: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. ``weights`` has one row per language and one column per ``active`` (nonzero) feature."""

    languages: tuple[str, ...]
    idf: np.ndarray
    active: np.ndarray
    weights: np.ndarray
    temperature: float


def fit_language_model(
    docs: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Train a classifier on labelled rows whose text contains a letter. IDs are used only for sampling.

    Duplicate rows each count toward the document frequencies but are deduplicated in the sample.

    If no rows qualify, the model has no languages and classifies every text as undetermined.
    """
    columns = {"id": id_column, "text": text_column, "language": language_column}
    renamed_df = docs.select(
        *(F.col(column).alias(name) for name, column in columns.items())
    )
    labelled_df = renamed_df.where(
        F.col("language").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    idf = _inverse_document_frequencies(labelled_df)

    def vectorize(texts: pa.StringArray) -> tuple[list, list]:
        rows, features, values = _tf_idf(texts, idf)
        row_offsets = rows.searchsorted(np.arange(1, len(texts)))
        return np.split(features.astype(np.int32), row_offsets), np.split(
            values.astype(np.float32), row_offsets
        )

    def fit(sample: pa.Table) -> pa.Table:
        return _fit_sample(sample, config)

    vector = map_texts(
        "text", vectorize, "features array<int>, values array<float>", _SLICE_BYTES
    )
    sample_df = expand_struct(
        balanced_sample(labelled_df, "language", config.sample_rows), vector
    )
    sample_df = sample_df.select(
        "language", "features", "values", F.xxhash64("id", "text").alias("draw")
    )
    schema = (
        "languages array<string>, active binary, weights binary, temperature double"
    )
    model_df = sample_df.groupBy().applyInArrow(fit, schema)
    ((languages, active, weights, temperature),) = model_df.collect() or [
        ([], b"", b"", 1.0)
    ]
    active = np.frombuffer(active, np.int32)
    weights = np.frombuffer(weights, np.float32).reshape(len(languages), len(active))
    return LanguageModel(tuple(languages), idf, active, weights, temperature)


def identify_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add each text's most likely language as ``lang_pred`` and its probability as ``score``, without a shuffle.

    Null texts and texts with no letters get "und" and a score of 0. Ties go to the language that sorts first.
    Duplicate rows get identical results, and empty input returns an empty DataFrame. Each text is processed in full
    by a single task, so task memory grows linearly with text length.
    """
    labels = np.array([*model.languages, UNDETERMINED], object)
    feature_to_column = np.full(NUM_FEATURES, -1, np.int32)
    feature_to_column[model.active] = np.arange(len(model.active))

    def predict(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        rows, features, values = _tf_idf(texts, model.idf)
        has_features = np.bincount(rows, minlength=len(texts)) > 0
        if not model.languages:
            return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        is_active = feature_to_column[features] >= 0
        rows, columns, values = (
            rows[is_active],
            feature_to_column[features[is_active]],
            values[is_active],
        )
        logits = np.array(
            [
                np.bincount(rows, weights[columns] * values, len(texts))
                for weights in model.weights
            ]
        )
        probs = _softmax(logits.T / model.temperature)
        return labels[np.where(has_features, probs.argmax(axis=1), -1)], np.where(
            has_features, probs.max(axis=1), 0.0
        )

    return expand_struct(
        docs,
        map_texts(text_column, predict, "lang_pred string, score double", _SLICE_BYTES),
    )


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Write a model to a new JSON file, for use on an unlabelled corpus."""
    files.write_json(
        spark,
        path,
        {name: np.asarray(value).tolist() for name, value in vars(model).items()},
    )


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    if (saved := files.read_json(spark, path)) is None:
        raise FileNotFoundError(path)
    dtypes = {"idf": np.float32, "active": np.int32, "weights": np.float32}
    arrays = {name: np.array(saved[name], dtype) for name, dtype in dtypes.items()}
    return LanguageModel(
        tuple(saved["languages"]), temperature=saved["temperature"], **arrays
    )


def fit_ftrl_proximal(
    examples: Sequence[Example], num_classes: int, config: TrainingConfig
) -> np.ndarray:
    """Fit a feature-by-class weight matrix with FTRL-Proximal on ``(features, values, label)`` examples."""
    seen = np.zeros(NUM_FEATURES, bool)
    for features, _, _ in examples:
        seen[features] = True
    feature_to_index = np.cumsum(seen) - 1
    z, grad_sq_sum = np.zeros((2, seen.sum(), num_classes))

    def compute_weights(z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        thresholded = np.sign(z) * np.maximum(np.abs(z) - config.l1, 0)
        return -thresholded / (
            (config.beta + np.sqrt(grad_sq_sum)) / config.alpha + config.l2
        )

    rng = np.random.default_rng(config.seed)
    for _ in range(config.epochs):
        for example_index in rng.permutation(len(examples)):
            features, values, label = examples[example_index]
            indices = feature_to_index[features]
            old_z = z[indices]
            old_sq_sum = grad_sq_sum[indices]
            current_weights = compute_weights(old_z, old_sq_sum)
            errors = _softmax(values @ current_weights)
            errors[label] -= 1
            gradient = np.outer(values, errors)
            grad_sq_sum[indices] = new_sq_sum = old_sq_sum + gradient**2
            z[indices] = (
                old_z
                + gradient
                - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum))
                / config.alpha
                * current_weights
            )

    weights = np.zeros((NUM_FEATURES, num_classes), np.float32)
    weights[seen] = compute_weights(z, grad_sq_sum)
    return weights


def fit_temperature(examples: Sequence[Example], weights: np.ndarray) -> float:
    """Return the temperature that minimizes cross-entropy on held-out examples, or 1 if there are none.

    Labels use add-one smoothing, as if each class had one extra example. Otherwise a perfectly classified sample
    would drive the temperature to zero.
    """
    if not examples:
        return 1.0
    num_classes = weights.shape[1]
    logits = np.array(
        [values @ weights[features] for features, values, _ in examples], float
    )
    targets = (len(examples) * np.eye(num_classes)[[y for _, _, y in examples]] + 1) / (
        len(examples) + num_classes
    )

    def cross_entropy(temperature: float) -> float:
        scaled = logits / temperature
        return (
            targets * (np.logaddexp.reduce(scaled, axis=1, keepdims=True) - scaled)
        ).sum()

    return float(min(np.geomspace(0.02, 50, 201), key=cross_entropy))


def _fit_sample(sample: pa.Table, config: TrainingConfig) -> pa.Table:
    """Fit and calibrate in the task that holds the bounded sample, so only the sparse model is sent to the driver."""
    languages, labels = np.unique(sample["language"].to_numpy(), return_inverse=True)
    examples = list(
        zip(
            sample["features"].to_numpy(),
            sample["values"].to_numpy(),
            labels,
            strict=True,
        )
    )
    train_set = []
    calibration_set = []
    label_counts = Counter()
    for row in np.lexsort((sample["draw"].to_numpy(), labels)):
        label_counts[labels[row]] += 1
        (
            train_set
            if label_counts[labels[row]] % CALIBRATION_INTERVAL
            else calibration_set
        ).append(examples[row])

    weights = fit_ftrl_proximal(train_set, len(languages), config)
    active = np.flatnonzero(weights.any(axis=1)).astype(np.int32)
    model = {
        "languages": languages.tolist(),
        "active": active.tobytes(),
        "weights": weights[active].T.tobytes(),
        "temperature": fit_temperature(calibration_set, weights),
    }
    return pa.Table.from_pylist([model])


def _inverse_document_frequencies(labelled_df: DataFrame) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The extra slot at index NUM_FEATURES holds the document count.
        counts = np.zeros(NUM_FEATURES + 1, np.int64)
        for batch in batches:
            counts[NUM_FEATURES] += len(batch)
            for texts in iter_slices(batch["text"], _SLICE_BYTES):
                np.add.at(counts, _ngram_counts(texts)[1], 1)
        features = np.flatnonzero(counts)
        yield pa.record_batch({"feature": features, "documents": counts[features]})

    partial_counts_df = labelled_df.select("text").mapInArrow(
        count_doc_frequencies, "feature long, documents long"
    )
    counts = np.zeros(NUM_FEATURES + 1)
    for feature, doc_count in (
        partial_counts_df.groupBy("feature").sum("documents").collect()
    ):
        counts[feature] = doc_count
    return (
        1 + np.log((1 + counts[NUM_FEATURES]) / (1 + counts[:NUM_FEATURES]))
    ).astype(np.float32)


def _tf_idf(
    texts: pa.StringArray, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalized TF-IDF vectors in sparse COO format, as ``(rows, features, values)``."""
    rows, features, counts = _ngram_counts(texts)
    values = (1 + np.log(counts)) * idf[features]
    return rows, features, values / np.sqrt(np.bincount(rows, values**2))[rows]


def _ngram_counts(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices, n-gram hashes and counts, sorted by row and hash. Texts with no letters have no entries."""
    code_points, rows = _extract_letters(texts)
    shifted_rows = rows << FEATURE_BITS
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    keys = []
    for length in range(1, MAX_NGRAM_LENGTH + 1):
        hashes = (
            (hashes ^ (hashes >> 15))[:-1] + code_points[length - 1 :]
        ) * _HASH_MULTIPLIER
        is_valid = (
            code_points != _SPACE
            if length == 1
            else rows[length - 1 :] == rows[: len(hashes)]
        )
        keys.append(
            (shifted_rows[: len(hashes)] | (hashes >> (32 - FEATURE_BITS)))[is_valid]
        )
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return (
        (unique_keys >> FEATURE_BITS).astype(np.intp),
        (unique_keys & (NUM_FEATURES - 1)).astype(np.intp),
        counts,
    )


def _extract_letters(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return code points and row indices for lowercased letters and their combining marks.

    Each word is delimited by a single space on either side.
    """
    padded = [f" {text} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    rows = np.repeat(
        np.arange(len(padded), dtype=np.uint32), [len(text) for text in padded]
    )

    occurrences = np.bincount(code_points)
    lowercase_table = np.full(len(occurrences), _SPACE, np.uint32)
    is_mark = np.zeros(len(occurrences), bool)
    for code_point in np.flatnonzero(occurrences).tolist():
        if chr(code_point).isalpha():
            lowercase_table[code_point] = ord(chr(code_point).lower()[0])
        is_mark[code_point] = unicodedata.category(chr(code_point)).startswith("M")
    letters = lowercase_table[code_points]
    mark_positions = np.flatnonzero(is_mark[code_points])
    mark_positions = mark_positions[letters[mark_positions - 1] != _SPACE]
    letters[mark_positions] = code_points[mark_positions]

    keep_mask = np.ones(len(letters), bool)
    keep_mask[1:] = (
        (letters[1:] != _SPACE) | (letters[:-1] != _SPACE) | (rows[1:] != rows[:-1])
    )
    return letters[keep_mask], rows[keep_mask]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
