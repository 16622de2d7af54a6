"""Five-stage pipeline from raw documents to packed training sequences, built on :mod:`spinbook.llm`.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage except the last
preserves its input columns, regardless of their names. Empty input produces empty output. Each text is scored and
packed within a single task, so that task's memory usage grows linearly with the text's length.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinbook.llm import jaccard, language, mixing, packing, quality, queries
from spinbook.llm.stages import run_stages
from spinbook.session import get_session
from spinbook.workspace import scratch_path

log = logging.getLogger("spinbook.llm.pipeline")

MIN_LANGUAGE_SCORE = 0.5
# Spark config key for the path of a model saved by :func:`spinbook.llm.language.save_language_model`.
LANGUAGE_MODEL_SETTING = "spark.spinbook.language.model"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose predicted language has a probability of at least ``MIN_LANGUAGE_SCORE``.

    Uses the model from the session config, or fits one on the corpus labels. Unlabelled documents can still pass.
    If the model has no languages, logs a warning and keeps every text containing a letter. Texts that are null,
    empty or contain no letters are dropped. Duplicate rows are either all kept or all dropped.
    """
    model_path = spark.conf.get(LANGUAGE_MODEL_SETTING, "")
    model = (
        language.load_language_model(spark, model_path)
        if model_path
        else language.fit_language_model(docs)
    )
    if not model.languages:
        log.warning(
            "No language labels, so no text is judged by its language. Set %s",
            LANGUAGE_MODEL_SETTING,
        )
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return _filter_preserving_columns(
        docs,
        lambda df: language.identify_language(df, model).where(
            f"score >= {MIN_LANGUAGE_SCORE}"
        ),
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base quality rules and resemble the trusted documents (threshold inclusive).

    Null, empty and short texts are dropped. Duplicate rows each count toward the corpus statistics, and are either
    all kept or all dropped.
    """
    ratios = quality.fit_likelihood_ratios(
        docs, queries.load_trusted_ids(spark, sf_dir)
    )
    return _filter_preserving_columns(
        docs, lambda df: quality.evaluate_quality(df, ratios).where("kept")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% Jaccard similarity on five-word shingles), keeping the smallest id per cluster.

    Null and empty texts match nothing and are kept. Rows with the same id and text are deduplicated. Ties between
    different texts with the same id are broken by hash.
    """
    return jaccard.drop_near_duplicates(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source mix, emitting each document zero, one or two times. Null counts as a source.

    Null and empty texts have no words and are dropped. Duplicate rows tie, so each is emitted equally often.
    """

    def resample(df: DataFrame) -> DataFrame:
        return mixing.explode_epochs(
            mixing.mix_sources(mixing.with_size_and_quality(df), **queries.MIX_CONFIG)
        )

    return _filter_preserving_columns(docs, resample)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into pieces and assign each piece a position in a packed sequence.

    Every copy of a row is packed, and epochs are packed separately so that no sequence contains a piece twice. A null
    or empty text yields one piece containing the end token. Pieces of equal length are ordered by id.
    """
    return packing.pack_pieces(
        queries.tokenize_documents(docs), queries.SEQUENCE_TOKENS, copies_apart=True
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("jaccard_join", keep_one_per_group),
    ("source_mix", mix_to_targets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter, deduplicate, mix and pack all documents. Each stage's output is checkpointed as Parquet."""
    return run_stages(spark, STAGES, sf_dir, scratch_path(spark, "corpus"))


def main() -> None:
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument(
        "data_dir", help="the folder of the Parquet tables documents and labels"
    )
    parser.add_argument(
        "output",
        help="where the stages are kept; a second run goes on after the last finished one",
    )
    parser.add_argument(
        "--language-model",
        help="a saved language model, for documents without language labels",
    )
    options = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("spinbook").setLevel(logging.INFO)
    settings = (
        {LANGUAGE_MODEL_SETTING: options.language_model}
        if options.language_model
        else {}
    )
    run_stages(get_session(settings=settings), STAGES, options.data_dir, options.output)


def _filter_preserving_columns(
    docs: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``filter_fn`` to ``docs``, wrapping the input columns in a struct so its output cannot overwrite them."""
    return filter_fn(
        docs.select("doc_id", "text", "source", F.struct("*").alias("document"))
    ).select("document.*")


if __name__ == "__main__":
    main()
