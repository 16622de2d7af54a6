"""URL allowlists and blocklists, matched on hashes of host suffixes and path prefixes using only native Spark."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spinbook.joins import broadcast_or_salted_join
from spinbook.llm.columns import constant_array, text_or_empty

# The host follows the first "://". The path follows the host and ends before any query or fragment.
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of ``(verdict, host, path)`` rules. Prefer files for long lists."""
    structs = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_structs = structs.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(typed_structs))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    id_column: str = "page_id",
    url_column: str = "url",
    prefix_bytes: int = 4,
) -> DataFrame:
    """Return each page's id, ``host``, ``path``, best matching ``rule`` (or null) and ``verdict``.

    ``rules`` has ``verdict`` (allow or block), ``host`` and ``path`` columns. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest match takes precedence; ties go to the longer
    host, then to block. Pages with no matching rule get the ``default`` verdict.

    Each URL is expanded into candidate (host suffix, path prefix) pairs, limited to the label counts and path lengths
    present in the rules. The join key is the first ``prefix_bytes`` bytes of the SHA-256 digest, and matches are
    verified against the full digest.

    A URL that is null or lacks "://" has an empty host and path and matches no rule. Duplicate rows and null ids are
    preserved. Other columns are ignored. Rules without a host or verdict are ignored, and a null path is treated as
    empty. Empty ``pages`` returns no rows. The number of candidates per URL is bounded by the rules' distinct label
    counts and path lengths, however long the URL is.
    """
    rules = _normalize_rules(rules)
    label_counts_expr = F.collect_set(F.size(F.split("host", r"\.")))
    label_counts, path_lengths = rules.select(
        label_counts_expr, F.collect_set(F.length("path"))
    ).first()

    url = text_or_empty(url_column)
    urls = pages.select(
        F.col(id_column).alias("id"),
        _lower_ascii(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    digests = _expression_digests(
        sorted(label_counts) or [1], sorted(path_lengths) or [0]
    )
    prefix = F.substring("digest", 1, prefix_bytes).alias("prefix")
    candidates = urls.select(
        "*", F.posexplode_outer(digests).alias("place", "digest")
    ).select("*", prefix)

    entries = rules.select(
        _digest(F.col("host"), F.col("path")).alias("digest"),
        _precedence().alias("match"),
    )
    buckets = (
        entries.distinct()
        .groupBy(prefix)
        .agg(F.collect_list(F.struct("digest", "match")).alias("entries"))
    )
    verified_entries = F.filter(
        "entries", lambda entry: entry["digest"] == F.col("digest")
    )
    matches = broadcast_or_salted_join(
        candidates, buckets, ["prefix"], ["id", "host", "path"], "left"
    ).select(
        "id",
        "host",
        "path",
        F.array_max(verified_entries["match"]).alias("match"),
        (F.coalesce("place", F.lit(0)) == 0).alias("is_first"),
    )

    best_matches = (
        matches.where("is_first OR match IS NOT NULL")
        .groupBy("id", "host", "path")
        .agg(F.max("match").alias("match"), F.count_if("is_first").alias("copies"))
    )
    return best_matches.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    ).select(
        F.col("id").alias(id_column),
        "host",
        "path",
        "match.rule",
        F.coalesce("match.verdict", F.lit(default)).alias("verdict"),
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    valid_rules = rules.where("host != '' AND verdict IN ('allow', 'block')")
    return valid_rules.select(
        "verdict",
        _lower_ascii(F.col("host")).alias("host"),
        text_or_empty("path").alias("path"),
    )


def _precedence() -> Column:
    """Build a sortable struct for a rule. The largest value has the highest precedence."""
    rule = F.concat("host", "path")
    return F.struct(F.length(rule), F.length("host"), "verdict", rule.alias("rule"))


def _expression_digests(
    label_counts: Sequence[int], path_lengths: Sequence[int]
) -> Column:
    host, path = F.col("host"), F.col("path")
    counts, lengths = (
        constant_array(values).cast("array<int>")
        for values in (label_counts, path_lengths)
    )
    suffixes = F.array_distinct(
        F.transform(
            counts, lambda n: F.call_function("substring_index", host, F.lit("."), -n)
        )
    )
    prefixes = F.transform(
        F.filter(lengths, lambda n: n <= F.length(path)), lambda n: F.left(path, n)
    )
    return F.flatten(
        F.transform(
            prefixes,
            lambda prefix: F.transform(
                suffixes, lambda suffix: _digest(suffix, prefix)
            ),
        )
    )


def _digest(host: Column, path: Column) -> Column:
    # A URL's host and path cannot contain "#", so it is an unambiguous delimiter.
    return F.unhex(F.sha2(F.concat(host, F.lit("#"), path), 256))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
