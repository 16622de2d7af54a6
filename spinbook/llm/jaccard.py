"""Exact Jaccard similarity self-join on word shingles, using T-occurrence search.

A set of n shingles can only match a set that shares at least T = ceil(threshold * n) of them. The join reduces the
corpus to task-sized blocks without losing any match, and searches them with :mod:`spinbook.llm.overlap_search`.

1. Documents with identical shingle sets are deduplicated into one *node*.
2. A node with more than n - T shingles that appear in no other node cannot have a link, and is pruned.
3. Two linked nodes share one of the n - T + 1 rarest shingles of each (prefix filtering). Posting lists with the same
   first node form a *cell*, and each node is assigned to the cells of its rarest shingles. A pair is compared only in
   its first common cell.
4. In an oversized cell, the nodes within half the maximum distance of a pivot node form a *clique*. Jaccard distance
   is a metric, so these are all linked and need no pairwise comparison. When only connected components are needed, a
   link to the pivot is enough.
5. Cells are split into blocks. A task searches one pair of blocks (a *tile*) and returns one row per linked node,
   with its link count and one edge of a spanning forest.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinbook.frames import with_columns, select_columns, aggregate_by
from spinbook.joins import (
    broadcast_if_small,
    fits_broadcast,
    broadcast_or_salted_join,
    unique_column_name,
)
from spinbook.llm.batches import MEGABYTE, map_texts
from spinbook.llm.columns import expand_struct
from spinbook.llm.overlap_search import InvertedIndex
from spinbook.llm.shingles import shingle_hashes, word_hashes
from spinbook.operators.identity import connected_components
from spinbook.session import temporary_setting
from spinbook.workspace import materialize, scratch_path, scratch_scope

# Per-node overhead added to a block's load, which bounds the number of nodes in a block of short texts.
_NODE_LOAD = 128
# Extra fraction of the hash range sampled in step 2, beyond the fraction of unshared shingles a linked set may have.
_PREFILTER_MARGIN = 0.2
_NO_CLIQUE = -1
# Makes Spark delete each step's shuffle files once its output is written, instead of at a later garbage collection.
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class SimilarityConfig:
    """Join settings: texts are linked if their ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    ``block_load`` is the approximate number of shingles per block. It bounds task memory and does not affect results.
    """

    width: int = 5
    threshold: float = 0.8
    block_load: int = 250_000

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "The width must be at least 1, and the threshold above 0 and at most 1"
            )

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


def jaccard_join(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` (smallest reachable id) and ``n_links`` to other rows.

    Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than the shingle width becomes one shingle.
    Texts that are null or have no words have no links. Duplicate rows are preserved and link to each other. A null id
    can belong to a component, but is its ``component_id`` only if there is no other id. Other columns are ignored, and
    empty input returns no rows. Each text is shingled in a single task, so task memory grows linearly with its length.
    """
    components = _compute_components(
        docs, config, (1 + config.exact_threshold) / 2, id_column, text_column
    )
    return components.select(
        F.col("row.id").alias(id_column),
        "n_shingles",
        F.expr("first.id AS component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate ``docs``, keeping one row with the smallest id from each :func:`jaccard_join` component.

    If the keys to drop are small enough to broadcast, the corpus is not shuffled. Only rows with the same id and text
    are then shuffled, to deduplicate them.
    """
    key_column = unique_column_name("row", docs)
    components = _compute_components(
        docs, config, config.exact_threshold, id_column, text_column
    )
    key_counts = components.groupBy(
        F.col("row").alias(key_column), F.expr("row = first").alias("is_first")
    ).count()
    duplicate_keys = materialize(
        key_counts.where("count > 1 OR NOT is_first"), "exceptions"
    )
    keyed_docs = docs.withColumn(key_column, _row_key(id_column, text_column))
    unique_docs = keyed_docs.join(
        broadcast_if_small(duplicate_keys.select(key_column)), key_column, "left_anti"
    )
    exact_duplicates = keyed_docs.join(
        broadcast_if_small(duplicate_keys.where("is_first").select(key_column)),
        key_column,
        "left_semi",
    )
    return unique_docs.unionByName(exact_duplicates.dropDuplicates([key_column])).drop(
        key_column
    )


def _compute_components(
    docs: DataFrame,
    config: SimilarityConfig,
    clique_threshold: Fraction,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Materialize each ``row`` key with its ``n_shingles``, ``n_links`` and the ``first`` key of its component.

    Nodes whose similarity to a pivot is at least ``clique_threshold`` form a clique and are all counted as linked.
    """
    spark = docs.sparkSession
    texts = docs.select(
        _row_key(id_column, text_column).alias("row"), F.col(text_column).alias("text")
    )
    path = scratch_path(spark, "components")
    with scratch_scope(spark), temporary_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        sample_fraction = min(1 - config.threshold + _PREFILTER_MARGIN, 1)
        shingled_docs = materialize(
            _with_shingle_sets(texts, config.width, sample_fraction), "rows"
        )
        nodes = materialize(_build_nodes(shingled_docs, config), "nodes")
        candidate_sets = materialize(
            _build_candidate_sets(texts, nodes, config), "sets"
        )
        assigned_nodes = materialize(
            candidate_sets.join(_assign_cells(candidate_sets, config), "node"), "placed"
        )
        cliques = materialize(
            _find_cliques(assigned_nodes, config, clique_threshold), "cliques"
        )
        matches = _search_tiles(
            _assign_tiles(assigned_nodes, cliques, config), config.exact_threshold
        )
        links = materialize(
            matches.select("node", "peer", "links").union(_count_clique_links(cliques)),
            "links",
        )
        result = _assign_component_labels(shingled_docs, nodes, links)
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)


def _row_key(id_column: str, text_column: str) -> Column:
    """Build a key that distinguishes rows with null or duplicate ids by text hash, and sorts by id with nulls last."""
    doc_id = F.col(id_column)
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        F.xxhash64(text_column).alias("hash"),
    )


def _max_unmatched_shingles(config: SimilarityConfig) -> Column:
    """Return n - T, the maximum number of a set's shingles that can be missing from a matching set."""
    distance = 1 - config.exact_threshold
    return F.expr(f"n_shingles * {distance.numerator} div {distance.denominator}")


def _with_shingle_sets(
    texts: DataFrame, width: int, sample_fraction: float
) -> DataFrame:
    """Replace ``text`` with the ``digest``, ``n_shingles`` and ``shingles`` of its shingle set.

    ``shingles`` includes only those in the lowest ``sample_fraction`` of the hash range.
    """
    max_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))

    def shingle_batch(batch: pa.StringArray) -> tuple[list, list, list]:
        digests, sizes, samples = [], [], []
        for words in word_hashes(pc.ascii_lower(batch)):
            shingles = np.sort(shingle_hashes(words, width))
            shingles = np.concatenate(
                [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
            )
            digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            sizes.append(len(shingles))
            samples.append(
                shingles[: shingles.searchsorted(max_hash, "right")].view(np.int64)
            )
        return digests, sizes, samples

    shingle_struct = map_texts(
        "text",
        shingle_batch,
        "digest binary, n_shingles long, shingles array<long>",
        4 * MEGABYTE,
    )
    return expand_struct(texts, shingle_struct).drop("text")


def _build_nodes(shingled_docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return one node per distinct shingle set. ``is_open`` is false if the sampled shingles rule out any link."""
    postings = select_columns(
        shingled_docs, owner="xxhash64(digest)", shingle="explode(shingles)"
    )
    shingle_owners = aggregate_by(
        postings, ["shingle"], owner="min(owner)", last="max(owner)"
    )
    unshared_counts = aggregate_by(
        shingle_owners.where("owner = last"), ["owner"], private="count(*)"
    )
    distinct_sets = aggregate_by(
        shingled_docs.where("n_shingles > 0"),
        ["digest", "n_shingles"],
        row="min(row)",
        copies="count(*)",
    )
    set_stats = with_columns(distinct_sets, owner="xxhash64(digest)").join(
        unshared_counts, "owner", "left"
    )
    is_candidate = F.coalesce("private", F.lit(0)) <= _max_unmatched_shingles(config)
    return select_columns(
        set_stats,
        "digest",
        "row",
        "copies",
        node=F.monotonically_increasing_id(),
        is_open=is_candidate,
    )


def _build_candidate_sets(
    texts: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute full shingle sets for the candidate nodes. Recomputing these is cheaper than storing every set."""
    candidates = nodes.where("is_open").select("row", "node", "copies")
    candidate_texts = texts.join(
        F.broadcast(candidates) if fits_broadcast(candidates) else candidates, "row"
    ).dropDuplicates(["row"])
    return _with_shingle_sets(candidate_texts, config.width, 1).select(
        "node", "copies", "n_shingles", "shingles"
    )


def _assign_cells(candidate_sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``cells`` and ``typical`` (the length of the shortest posting list) for each node that has a cell."""
    postings = select_columns(
        candidate_sets, "node", "n_shingles", shingle="explode(shingles)"
    )
    shared_postings = _build_shared_postings(postings, config)
    list_counts = aggregate_by(
        shared_postings, ["node", "n_shingles", "length", "cell"], lists="count(*)"
    )
    # Shingles are ranked by (length, cell, hash). A node's unshared shingles have no row here and rank first.
    prefixes = with_columns(
        list_counts,
        rarer="n_shingles - sum(lists) OVER (PARTITION BY node ORDER BY length DESC, cell DESC)",
    ).where(F.col("rarer") <= _max_unmatched_shingles(config))
    return aggregate_by(
        prefixes,
        ["node"],
        cells="sort_array(collect_set(cell))",
        typical="max(if(rarer = 0, length, 1))",
    )


def _build_shared_postings(postings: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the postings of shingles shared by multiple nodes, with their posting list's ``length`` and ``cell``.

    Lists longer than a block's node limit use a broadcast or salted join, so a hot key never lands in a single task.
    """
    list_stats = aggregate_by(
        postings, ["shingle"], length="count(*)", cell="min(node)"
    )
    list_stats = materialize(list_stats.where("length > 1"), "lists")
    long_lists = materialize(
        list_stats.where(f"length > {config.block_load // _NODE_LOAD}"), "long-lists"
    )
    joined = broadcast_or_salted_join(
        postings, long_lists, ["shingle"], ["node"], "left"
    )
    short_list_postings = (
        joined.where("cell IS NULL")
        .select(*postings.columns)
        .join(list_stats, "shingle")
    )
    return short_list_postings.unionByName(joined.where("cell IS NOT NULL"))


def _entries(assigned_nodes: DataFrame) -> DataFrame:
    """Explode to one row per (node, cell), with the node's preceding cells in ``earlier``."""
    entries = assigned_nodes.select("*", F.posexplode("cells").alias("place", "cell"))
    return with_columns(
        entries, earlier="slice(cells, 1, place)", load=f"n_shingles + {_NODE_LOAD}"
    ).drop("cells", "place")


def _find_cliques(
    assigned_nodes: DataFrame, config: SimilarityConfig, clique_threshold: Fraction
) -> DataFrame:
    """Assign a ``clique`` to each node that meets ``clique_threshold`` against the pivot of its first oversized cell."""
    entries = _entries(assigned_nodes)
    cells = aggregate_by(
        entries,
        ["cell"],
        blocks=f"ceil(sum(load) / {config.block_load})",
        node="max_by(node, struct(typical, n_shingles, node))",
    )
    oversized_cells = materialize(cells.where("blocks > 1"), "crowded-cells")
    memberships = broadcast_or_salted_join(
        entries.select("node", "cell"), oversized_cells.drop("node"), ["cell"], ["node"]
    )
    first_cells = aggregate_by(
        memberships, ["node"], cell="min(cell)", blocks="min_by(blocks, cell)"
    )

    members = with_columns(
        assigned_nodes.join(first_cells, "node"),
        block="1 + pmod(xxhash64(node), blocks)",
        other="0L",
    )
    pivots = with_columns(
        assigned_nodes.join(oversized_cells, "node"), node="-1L", block="0L"
    )
    pivots = with_columns(pivots, other="explode(sequence(1L, blocks))")
    tiles = with_columns(
        members.unionByName(pivots),
        clique=f"{_NO_CLIQUE}L",
        earlier="CAST(array() AS array<bigint>)",
    )
    matches = _search_tiles(tiles, clique_threshold).where("node >= 0")
    return select_columns(matches, "node", "copies", clique="cell")


def _count_clique_links(cliques: DataFrame) -> DataFrame:
    totals = aggregate_by(cliques, ["clique"], peer="min(node)", total="sum(copies)")
    return select_columns(
        broadcast_or_salted_join(cliques, totals, ["clique"], ["node"]),
        "node",
        "peer",
        links="total - copies",
    )


def _assign_tiles(
    assigned_nodes: DataFrame, cliques: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Assign each entry a ``block``, and replicate it for each ``other`` block in its cell that it is compared with.

    A clique too large for one block is the *core* of its cell. Core blocks come last and pair only with non-core blocks.
    """
    labelled = assigned_nodes.join(cliques.drop("copies"), "node", "left").fillna(
        _NO_CLIQUE, ["clique"]
    )
    entries = _entries(labelled)
    max_load = config.block_load
    loads = with_columns(
        aggregate_by(entries, ["cell", "clique"], load="sum(load)", nodes="count(*)"),
        core_load=f"if(clique != {_NO_CLIQUE} AND load > {max_load}, load, NULL)",
    )
    cells = aggregate_by(
        loads,
        ["cell"],
        nodes="sum(nodes)",
        core="max_by(clique, core_load)",
        core_blocks=f"ceil(coalesce(max(core_load), 0) / {max_load})",
        rest_blocks=f"ceil((sum(load) - coalesce(max(core_load), 0)) / {max_load})",
    )
    cells = materialize(cells.where("nodes > 1 AND rest_blocks > 0"), "cells")
    block_entries = with_columns(
        broadcast_or_salted_join(entries, cells, ["cell"], ["node"]),
        block="if(clique <=> core, rest_blocks + pmod(xxhash64(node), core_blocks), pmod(xxhash64(node), rest_blocks))",
        others="if(clique <=> core, rest_blocks, rest_blocks + core_blocks)",
    )
    return with_columns(block_entries, other="explode(sequence(0L, others - 1))")


def _search_tiles(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, threshold)

    columns = ("cell", "block", "node", "copies", "clique", "earlier", "shingles")
    keyed_tiles = select_columns(
        tiles, *columns, low="least(block, other)", high="greatest(block, other)"
    )
    return keyed_tiles.groupBy("cell", "low", "high").applyInArrow(
        search, "cell long, node long, copies long, peer long, links long"
    )


def _search_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Index the ``high`` block and probe it with each set in the ``low`` block, which may be the same block."""
    tile = tile.sort_by(
        [("block", "descending"), ("clique", "ascending"), ("node", "ascending")]
    )
    block, node, copies, clique = (
        tile[name].to_numpy() for name in ("block", "node", "copies", "clique")
    )
    shingle_sets, earlier_cells = (
        tile[name].to_numpy() for name in ("shingles", "earlier")
    )
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    n_indexed = int((block == tile["high"][0].as_py()).sum())
    queries = np.flatnonzero(block == tile["low"][0].as_py())
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))

    if n_indexed and len(queries):
        shingle_index = InvertedIndex(shingle_sets[:n_indexed])
        cell_index = (
            InvertedIndex(earlier_cells[:n_indexed])
            if any(map(len, earlier_cells[queries]))
            else None
        )
        for query in queries:
            eligible = np.arange(n_indexed) < query
            if clique[query] != _NO_CLIQUE:
                eligible &= clique[:n_indexed] != clique[query]
            if len(earlier_cells[query]):
                eligible &= ~cell_index.holders(earlier_cells[query])
            if not eligible.any():
                continue
            min_overlap = -(
                -sizes[query] * threshold.numerator // threshold.denominator
            )
            matches, overlaps = shingle_index.search(
                shingle_sets[query], min_overlap, eligible
            )
            union_sizes = sizes[query] + sizes[matches] - overlaps
            matches = matches[
                overlaps * threshold.denominator >= union_sizes * threshold.numerator
            ]
            link_counts[query] += copies[matches].sum()
            link_counts[matches] += copies[query]
            merge_mask = np.zeros(len(tile), bool)
            merge_mask[roots[matches]] = True
            roots[merge_mask[roots]] = roots[query]

    result = pa.table(
        {
            "cell": tile["cell"],
            "node": node,
            "copies": copies,
            "peer": node[roots],
            "links": link_counts,
        }
    )
    return result.filter(link_counts > 0)


def _assign_component_labels(
    shingled_docs: DataFrame, nodes: DataFrame, links: DataFrame
) -> DataFrame:
    roots = connected_components(select_columns(links, a="node", b="peer"))
    degrees = aggregate_by(links, ["node"], links="sum(links)")
    linked_nodes = (
        nodes.join(roots, "node", "left")
        .join(degrees, "node", "left")
        .where("copies > 1 OR links > 0")
    )
    linked_nodes = select_columns(
        linked_nodes,
        "digest",
        "row",
        root="coalesce(root, node)",
        n_links="coalesce(links, 0) + copies - 1",
    )
    linked_nodes = materialize(linked_nodes, "linked-nodes")
    min_keys = aggregate_by(linked_nodes, ["root"], first="min(row)")
    labels = materialize(
        broadcast_or_salted_join(
            linked_nodes.drop("row"), min_keys, ["root"], ["digest"]
        ).drop("root"),
        "labels",
    )
    labelled = broadcast_or_salted_join(
        shingled_docs.drop("shingles"), labels, ["digest"], ["row"], "left"
    )
    return select_columns(
        labelled,
        "row",
        "n_shingles",
        first="coalesce(first, row)",
        n_links="coalesce(n_links, 0)",
    )
