"""Per-language collocation mining: find phrases whose parts co-occur far more often than expected by chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spinbook.frames import with_columns, select_columns, aggregate_by
from spinbook.joins import broadcast_or_salted_join, unique_column_name
from spinbook.llm.columns import text_or_empty
from spinbook.llm.language import UNDETERMINED
from spinbook.llm.phrase_counts import PhraseCounts, SizingConfig, count_phrases
from spinbook.workspace import materialize, scratch_path, scratch_scope

# Number of salt buckets per language. Only each bucket's top phrases reach the final, single-task ranking.
HEATS = 256


def mine_collocations(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    subsumption_percent: int = 100,
    sizing: SizingConfig = SizingConfig(),
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Materialize the phrases of 2 to ``max_words`` words that occur at least ``min_count`` times in a language.

    Text is ASCII-lowercased, split into segments on ``.,;:!?`` and line breaks, then tokenized on spaces and tabs.
    Each output row has ``lang``, ``phrase``, the occurrence count ``a`` (within segments, including overlaps) and the
    language's total word count ``n``. ``score`` is the minimum of floor(1000 * a * n / (l * r)) over all two-way
    splits, computed exactly, where ``l`` and ``r`` are the counts of the two parts. Ties use the earliest split. A
    phrase is dropped if a longer frequent phrase contains it and has at least ``subsumption_percent`` percent of its count.

    A null language is treated as "und". Null and empty texts have no words. Duplicate rows are counted, other columns
    are ignored, and empty input returns no rows. Task memory is about 30 times the size of a block or its longest text.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError("A phrase must occur at least once, and be allowed two words")
    spark = docs.sparkSession
    texts = select_columns(
        docs,
        lang=F.coalesce(language_column, F.lit(UNDETERMINED)),
        text=text_or_empty(text_column),
    )
    path = scratch_path(spark, "collocations")
    with scratch_scope(spark):
        counts = count_phrases(texts, min_count, max_words, sizing)
        scored = score_phrases(counts, subsumption_percent)
        scored.write.parquet(path)
    return spark.read.schema(scored.schema).parquet(path)


def top_collocations(collocations: DataFrame, per_language: int = 2000) -> DataFrame:
    """Return the top phrases per language with a 1-based ``rank``, ordered by score, then count, then phrase bytes."""
    salt_column = unique_column_name("heat", collocations)
    sort_keys = (F.desc("score"), F.desc("a"), "phrase")
    ranked = collocations.withColumn(
        salt_column, F.pmod(F.xxhash64("phrase"), F.lit(HEATS))
    )
    for partition_keys in (["lang", salt_column], ["lang"]):
        rank = (
            F.row_number()
            .over(Window.partitionBy(*partition_keys).orderBy(*sort_keys))
            .cast("long")
        )
        ranked = ranked.withColumn("rank", rank).where(F.col("rank") <= per_language)
    return ranked.select("lang", "rank", *collocations.drop("lang", "rank").columns)


def score_phrases(counts: PhraseCounts, subsumption_percent: int) -> DataFrame:
    """Decode and score the phrases that are not subsumed. ``counts`` includes every subphrase of a frequent phrase."""
    splits = "sequence(1, size(ids) - 1)"
    parts = f"""concat(transform(ids, id -> array(id)), transform({splits}, k -> slice(ids, 1, k)),
                       transform({splits}, k -> slice(ids, k + 1, size(ids))))"""
    phrase_parts = _drop_subsumed_phrases(
        counts.phrases, subsumption_percent
    ).selectExpr("*", f"posexplode({parts}) AS (place, part)")
    part_counts = counts.phrases.withColumnRenamed("ids", "part")
    aggregated = aggregate_by(
        broadcast_or_salted_join(
            materialize(phrase_parts, "phrase-parts"), part_counts, ["part"], ["ids"]
        ),
        ["ids", "a"],
        lang="max(lang)",
        parts="sort_array(collect_list(struct(place, count, word)))",
    )
    left = "parts[size(ids) + k - 1].count"
    right = "parts[2 * size(ids) + k - 2].count"
    score = f"(CAST(a AS DECIMAL(19,0)) * n * 1000) div (CAST({left} AS DECIMAL(19,0)) * {right})"
    scored = with_columns(
        broadcast_or_salted_join(aggregated, counts.totals, ["lang"], ["ids"]),
        phrase="array_join(slice(parts.word, 1, size(ids)), ' ')",
        cut=f"array_min(transform({splits}, k -> struct({score} AS score, k, {left} AS l, {right} AS r)))",
    )
    return scored.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def _drop_subsumed_phrases(phrases: DataFrame, subsumption_percent: int) -> DataFrame:
    """Drop phrases subsumed by a longer phrase.

    Checking one-word extensions is enough: any subsuming phrase contains one that is at least as frequent.
    """
    candidates = select_columns(phrases.where("size(ids) > 1"), "ids", a="count")
    subphrase_expr = (
        "explode(array(slice(ids, 1, size(ids) - 1), slice(ids, 2, size(ids))))"
    )
    subphrases = select_columns(
        candidates.where("size(ids) > 2"), ids=subphrase_expr, longer="a"
    )
    merged = aggregate_by(
        candidates.unionByName(subphrases, allowMissingColumns=True),
        ["ids"],
        a="max(a)",
        longer="max(longer)",
    )
    return merged.where(
        f"longer IS NULL OR 100 * longer < {subsumption_percent} * a"
    ).drop("longer")
