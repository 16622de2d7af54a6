"""Identity resolution: cluster accounts that share a device or a social account."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from spinbook.frames import with_columns, select_columns, aggregate_by
from spinbook.joins import broadcast_or_salted_join
from spinbook.workspace import materialize

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINK_COLUMNS = ("device_id", "altid_socid")
EDGES_PER_TASK = 500_000


def cluster_accounts(
    spins: DataFrame,
    link_columns: Sequence[str] = LINK_COLUMNS,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Cluster accounts transitively by shared identifiers, returning each ``id`` with its cluster's minimum id and size.

    Null and empty identifiers are ignored. Accounts that share an identifier are each linked to the smallest id
    among them, which gives the same connected components as linking every pair.
    """
    stack_args = ", ".join(
        f"{kind}, nullif({column}, '')" for kind, column in enumerate(link_columns)
    )
    identifiers = spins.where("id IS NOT NULL").selectExpr(
        "id", f"stack({len(link_columns)}, {stack_args}) AS (kind, value)"
    )
    identifiers = materialize(identifiers.distinct(), "identifiers")
    identifier_stats = aggregate_by(
        identifiers.where("value IS NOT NULL"),
        ["kind", "value"],
        first="min(id)",
        holders="count(*)",
    )
    shared_identifiers = materialize(
        identifier_stats.where("holders > 1"), "shared-identifiers"
    )
    edges = select_columns(
        broadcast_or_salted_join(
            identifiers, shared_identifiers, ["kind", "value"], ["id"]
        ),
        a="id",
        b="first",
    )
    components = connected_components(edges, edges_per_task)

    clusters = materialize(
        aggregate_by(components, ["root"], first="min(node)", size="count(*)"),
        "clusters",
    )
    members = broadcast_or_salted_join(
        components, clusters, ["root"], ["node"]
    ).withColumnRenamed("node", "id")
    accounts = identifiers.select("id").distinct().join(members, "id", "left")
    return select_columns(
        accounts,
        "id",
        cluster_id="coalesce(first, id)",
        cluster_size="coalesce(size, 1)",
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in the edge list ``(a, b)`` with the ``root`` of its connected component.

    Uses randomized contraction (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
    Each iteration merges a node into the lowest-ranked node it can reach within any one partition of the edges.
    Ranks are re-randomized each iteration, so the graph shrinks by a constant factor even along chains. Partitions are
    balanced regardless of node degree, and the final iteration runs once the edges fit in a single partition.
    """
    root_mappings = []
    while True:
        canonical_edges = select_columns(
            edges.where("a != b"), a="least(a, b)", b="greatest(a, b)"
        ).distinct()
        edges = materialize(canonical_edges, "edges")
        num_partitions = max(math.ceil(edges.count() / edges_per_task), 1)
        rank_exprs = {
            f"rank_{endpoint}": f"xxhash64({len(root_mappings)}, {endpoint})"
            for endpoint in "ab"
        }
        local_roots = with_columns(
            edges.repartitionByRange(num_partitions, "a", "b"), **rank_exprs
        ).mapInArrow(_find_local_roots, "node bigint, root bigint, rank bigint")
        root_mappings.append(
            materialize(
                aggregate_by(local_roots, ["node"], root="min_by(root, rank)"), "merges"
            )
        )
        if num_partitions == 1:
            break
        edges = _relabel_nodes(
            _relabel_nodes(edges, "a", root_mappings[-1]), "b", root_mappings[-1]
        )

    roots = root_mappings.pop()
    while root_mappings:
        roots = materialize(_relabel_nodes(root_mappings.pop(), "root", roots), "roots")
    return roots


def _relabel_nodes(df: DataFrame, column: str, root_mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root in ``root_mapping``, leaving unmapped nodes unchanged."""
    joined = broadcast_or_salted_join(
        df,
        select_columns(root_mapping, **{column: "node"}, merged="root"),
        [column],
        df.columns,
        "left",
    )
    return with_columns(joined, **{column: f"coalesce(merged, {column})"}).drop(
        "merged"
    )


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node of its partition-local component, using hooking and pointer jumping."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    ranks, first_indices, endpoint_indices = np.unique(
        np.concatenate([edges["rank_a"], edges["rank_b"]]), True, True
    )
    nodes = np.concatenate([edges["a"], edges["b"]])[first_indices]
    left, right = np.split(endpoint_indices, 2)
    parent = np.arange(len(nodes))
    while (left != right).any():
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        left, right = parent[left], parent[right]
    yield pa.record_batch({"node": nodes, "root": nodes[parent], "rank": ranks[parent]})
