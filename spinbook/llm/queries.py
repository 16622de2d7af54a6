"""Queries that run each operator with its production settings over the full tables in a data directory.

The directory contains the Parquet tables ``documents``, ``labels``, ``embeddings`` and ``pages``. The TOKENIZER_DIR
environment variable points to the directory of tokenizer vocabularies.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spinbook.llm import (
    jaccard,
    language,
    licenses,
    mixing,
    neighbours,
    packing,
    quality,
    sharding,
    url_rules,
)
from spinbook.llm.collocations import top_collocations, mine_collocations
from spinbook.llm.discriminant import (
    fit_discriminant,
    score_quality,
    with_text_features,
)
from spinbook.llm.periodic_runs import collapse_runs
from spinbook.llm.token_counts import count_tokens
from spinbook.workspace import materialize

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 1024
SEQUENCE_TOKENS = 2048
NUM_SHARDS = 8
MIX_CONFIG = {"weights": (3, 1, 2), "total_epochs": 1.5, "max_epochs": 2}
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def load_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ids of the documents labelled as high quality."""
    return read(spark, data_dir, "labels").where("quality = 1").select("doc_id")


def get_tokenizer_path(name: str) -> str:
    if not (tokenizer_dir := os.environ.get("TOKENIZER_DIR")):
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag those that exceed the context limit."""
    counts = count_tokens(
        read(spark, data_dir, "documents"), get_tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours, among all embeddings, of each vector whose id is divisible by 100."""
    embeddings = read(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        neighbours.build_index(embeddings), embeddings.where("vec_id % 100 = 0")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, along with the matching rule."""
    return url_rules.apply_url_rules(
        read(spark, data_dir, "pages"), url_rules.create_rule_table(spark, URL_RULES)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its similarity to the trusted documents, and whether it is kept."""
    docs = read(spark, data_dir, "documents")
    scored_docs = quality.evaluate_quality(
        docs, quality.fit_likelihood_ratios(docs, load_trusted_ids(spark, data_dir))
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored_docs.select("doc_id", *metric_columns, "base_failed", "kept", "score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix 1.5 times the size of the corpus."""
    docs = mixing.with_size_and_quality(read(spark, data_dir, "documents"))
    mixed = mixing.mix_sources(
        materialize(docs.select("doc_id", "source", "size", "quality"), "sizes"),
        **MIX_CONFIG,
    )
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree in the near-duplicate graph.

    Two documents are linked if their three-word shingles have a Jaccard similarity of at least 0.9.
    """
    return jaccard.jaccard_join(
        read(spark, data_dir, "documents"),
        jaccard.SimilarityConfig(width=3, threshold=0.9),
    )


def tokenize_documents(docs: DataFrame) -> DataFrame:
    """Tokenize ``docs`` into chunks that fit in a training sequence, with a checksum of each chunk's token ids."""
    chunks = packing.tokenize_and_split(
        docs, get_tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS, by_word=True
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's position."""
    return packing.pack_pieces(
        tokenize_documents(read(spark, data_dir, "documents")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the location of each match."""
    scanned = licenses.scan_licenses(read(spark, data_dir, "documents"))
    return scanned.select(
        "doc_id", "licenses", F.size("matches").alias("n_matches"), "matches"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The third of documents marked ``held_out`` is excluded from training."""
    docs = read(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(1, folds=3)
    )
    model = language.fit_language_model(docs.where("NOT held_out"))
    return language.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards balanced by byte size, and add a checksum of its text."""
    return sharding.assign_shards(
        read(spark, data_dir, "documents"), NUM_SHARDS
    ).selectExpr(
        "doc_id",
        "size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality. The ``held_out`` quarter is excluded from training."""
    features = with_text_features(read(spark, data_dir, "documents")).withColumn(
        "held_out", _in_fold(2, folds=4)
    )
    features = materialize(
        features.select("doc_id", "held_out", "statistics"), "statistics"
    )
    labels = read(spark, data_dir, "labels").select("doc_id", "quality").distinct()
    model = fit_discriminant(features.where("NOT held_out").join(labels, "doc_id"))
    return score_quality(features, model).select(
        "doc_id", "held_out", "score", "predicted"
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to five words that occur at least 100 times."""
    return top_collocations(mine_collocations(read(spark, data_dir, "documents")))


def collapsed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's periodic runs, and its words with each run collapsed to a single period."""
    return collapse_runs(
        read(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text")


def _in_fold(fold: int, folds: int) -> Column:
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False)
    )
