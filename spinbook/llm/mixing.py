"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source first contributes as many full epochs as fit in its target. For the remainder, each document gets a
sampling key, an exponential random variate divided by its quality weight, and documents are selected in key order
until their cumulative size fills the remaining budget.

To avoid sorting an entire source, sizes are aggregated into narrow key ranges (bands), and only the band where the
source's budget runs out is sorted. This gives a cutoff key per source, which is applied to each document independently.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spinbook.frames import with_columns, aggregate_by
from spinbook.joins import broadcast_or_salted_join, unique_column_name
from spinbook.llm.columns import text_or_empty, expand_struct, word_count
from spinbook.workspace import materialize

SourceWeights = Mapping[str | None, float] | Sequence[float]

# Bands per unit of ln(key). The largest band holds at most 1 / (e * BANDS) of a source's documents.
BANDS = 1024
MIN_QUALITY = 1e-9
_HASH_RANGE = 1 << 52


def with_size_and_quality(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``size`` (word count) and a simple ``quality`` score (fraction of characters that are letters or whitespace).

    Null and empty texts have size 0. Each text is processed in full, so memory grows linearly with text length.
    """
    text = text_or_empty(text_column)
    other_char_count = F.length(F.regexp_replace(text, r"[\p{L}\s]+", ""))
    quality = 1 - other_char_count / F.greatest(F.length(text), F.lit(1))
    return expand_struct(
        docs, F.struct(word_count(text).alias("size"), quality.alias("quality"))
    )


def mix_sources(
    docs: DataFrame,
    weights: SourceWeights,
    total_epochs: float = 1.0,
    max_epochs: int = 4,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    size_column: str = "size",
    quality_column: str = "quality",
) -> DataFrame:
    """Add ``source_size``, the source's ``target``, the document's ``copies`` and their total size (``taken``).

    A budget of ``total_epochs`` times the corpus size is allocated to sources in proportion to ``weights``. Weights
    are either a mapping by source name (unlisted sources get 0) or a sequence cycled over the sources in code-point
    order, nulls last. Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed.
    Documents are never split, so a source deviates from its target by at most half a document. The result is
    deterministic for a given ``seed``, regardless of partitioning.

    Null is treated as a separate source. Documents with a null or non-positive size get no copies. Documents with a
    null, non-finite or non-positive quality are sampled last. Rows with the same ID, size and quality share a sampling
    key and are selected together as one document. Empty input returns an empty DataFrame.
    """
    size = F.greatest(F.col(size_column).cast("long"), F.lit(0))
    # Wrap the source in a struct to make the join key null-safe.
    source = F.struct(F.col(source_column).alias("name"))
    key = _log_sampling_key(
        F.xxhash64(F.lit(seed), F.col(id_column), size),
        F.col(quality_column).cast("double"),
    )
    draws = materialize(
        docs.select(source.alias("source"), size.alias("size"), key.alias("key")),
        "draws",
    )

    sizes_df = aggregate_by(draws, ["source"], source_size="sum(size)")
    targets_df = materialize(
        _allocate_budget(
            sizes_df.withColumn("weight", _source_weight(weights)),
            total_epochs,
            max_epochs,
        ),
        "targets",
    )
    cutoffs_df = targets_df.join(
        _compute_cutoff_keys(draws, targets_df), "source", "left"
    )

    join_key = unique_column_name("mix_source", docs)
    plan_column = unique_column_name("mix_plan", docs)
    plan = F.struct("source_size", "target", "epochs", "last_key")
    plans_df = materialize(
        cutoffs_df.select(F.col("source").alias(join_key), plan.alias(plan_column)),
        "mix-plans",
    )
    joined_df = broadcast_or_salted_join(
        docs.withColumn(join_key, source),
        plans_df,
        [join_key],
        [id_column, size_column],
    )
    extra_copy = F.coalesce(key <= F.col(plan_column)["last_key"], F.lit(False)).cast(
        "long"
    )
    copies = F.when(size > 0, F.col(plan_column)["epochs"] + extra_copy).otherwise(0)
    source_stats = {
        name: F.col(plan_column)[name] for name in ("source_size", "target")
    }
    return joined_df.withColumns(
        {**source_stats, "copies": copies, "taken": copies * size}
    ).drop(join_key, plan_column)


def explode_epochs(mixed_df: DataFrame) -> DataFrame:
    """Explode the output of :func:`mix_sources` into one row per copy, with a zero-based ``epoch`` number."""
    return mixed_df.where("copies > 0").withColumn(
        "epoch", F.explode(F.expr("sequence(0, copies - 1)"))
    )


def _log_sampling_key(random_bits: Column, quality: Column) -> Column:
    uniform = (F.pmod(random_bits, F.lit(_HASH_RANGE)) + 0.5) / _HASH_RANGE
    weight = F.when(
        quality.between(MIN_QUALITY, math.nextafter(math.inf, 0)), quality
    ).otherwise(MIN_QUALITY)
    return F.log(-F.log(uniform)) - F.log(weight)


def _source_weight(weights: SourceWeights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or not all(0 <= value < math.inf for value in values):
        raise ValueError("Source weights must be given, finite and not negative")
    name = F.col("source.name")
    if isinstance(weights, Mapping):
        map_entries = chain.from_iterable(
            (F.lit(k), F.lit(float(v))) for k, v in weights.items() if k is not None
        )
        mapped_weight = F.try_element_at(
            F.create_map(*map_entries).cast("map<string, double>"), name
        )
        return F.when(name.isNull(), float(weights.get(None, 0))).otherwise(
            F.coalesce(mapped_weight, F.lit(0.0))
        )
    source_index = F.row_number().over(Window.orderBy(name.asc_nulls_last())) - 1
    return F.lit([float(value) for value in values])[source_index % len(values)]


def _allocate_budget(
    sources_df: DataFrame, total_epochs: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by closed-form water-filling, given one row per source.

    Sources reach their caps in order of cap / weight. Each source's level is the remaining budget per unit of
    remaining weight, assuming all preceding sources are capped. The maximum level is the one that iterative
    redistribution would converge to.
    """
    cap_window = Window.orderBy(
        F.expr("try_divide(cap, weight)").asc_nulls_last(), "source"
    )
    prior_rows = cap_window.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = cap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    budget_left = total_epochs * F.sum("source_size").over(all_rows) - F.coalesce(
        F.sum("cap").over(prior_rows), F.lit(0.0)
    )
    weight_left = F.sum("weight").over(all_rows) - F.coalesce(
        F.sum("weight").over(prior_rows), F.lit(0.0)
    )

    caps_df = with_columns(sources_df, cap=F.col("source_size") * float(max_epochs))
    levels_df = with_columns(
        caps_df,
        level=F.when(F.col("weight") > 0, F.try_divide(budget_left, weight_left)),
    )
    targets_df = with_columns(
        levels_df,
        target=F.least(
            "cap",
            F.col("weight") * F.coalesce(F.max("level").over(all_rows), F.lit(0.0)),
        ),
    )
    epochs_df = with_columns(
        targets_df, epochs="coalesce(floor(try_divide(target, source_size)), 0)"
    )
    return epochs_df.selectExpr(
        "source",
        "source_size",
        "target",
        "epochs",
        "target - epochs * source_size AS missing",
    )


def _compute_cutoff_keys(draws: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Return the largest sampling key selected for each source's final, partial epoch."""
    banded_df = with_columns(draws.where("size > 0"), band=f"floor(key * {BANDS})")
    bands_df = aggregate_by(
        banded_df, ["source", "band"], size="sum(size)", top="max(key)"
    ).join(targets_df, "source")
    band_window = Window.partitionBy("source").orderBy("band")
    budget_left = F.col("missing") - (F.sum("size").over(band_window) - F.col("size"))
    cutoff_bands_df = with_columns(
        bands_df, room=budget_left, key_before=F.lag("top").over(band_window)
    ).where("room > 0 AND room <= size")
    cutoff_bands_df = materialize(
        cutoff_bands_df.select("source", "band", "room", "key_before"), "edge-bands"
    )

    candidates_df = broadcast_or_salted_join(
        banded_df, cutoff_bands_df, ["source", "band"], ["key"]
    )
    key_sizes_df = aggregate_by(
        candidates_df, ["source", "room", "key_before", "key"], size="sum(size)"
    )
    midpoint = (
        F.sum("size").over(Window.partitionBy("source").orderBy("key"))
        - F.col("size") / 2
    )
    flagged_df = with_columns(key_sizes_df, fits=midpoint <= F.col("room"))
    return aggregate_by(
        flagged_df, ["source"], last_key="max(if(fits, key, key_before))"
    )
