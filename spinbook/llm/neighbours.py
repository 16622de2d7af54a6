"""Approximate nearest neighbour search using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Each vector is encoded as the signs of its coordinates after a learned rotation (iterative quantization: Gong and
Lazebnik, 2011). The code is split into m substrings, each with its own hash table. Codes that differ in fewer than
m * (s + 1) bits differ in at most s bits of some substring, so probing every table with up to s flipped bits retrieves
all codes within that Hamming radius. The candidates are then ranked by exact distance.

Codes are clustered into *cells* around pivot codes, and each cell is hash-partitioned by id into *shards* of bounded
size, which also spreads out duplicate vectors. A query first searches one shard of its own cell to get an upper bound
on its search radius, then searches only the cells that may intersect that radius. Identical queries are deduplicated,
and each task processes one shard and one block of queries.

Only vectors of the same dimension are comparable, so each dimension has a *space* with its own rotation and cells.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spinbook.frames import with_columns, select_columns, aggregate_by
from spinbook.joins import broadcast_or_salted_join
from spinbook.llm.batches import lengths_to_offsets, concat_ranges
from spinbook.llm.columns import constant_array, expand_struct
from spinbook.llm.sampling import bounded_sample
from spinbook.workspace import materialize

NUM_SUBSTRINGS = 16
SUBSTRING_BITS = 12
CODE_BITS = NUM_SUBSTRINGS * SUBSTRING_BITS


@dataclass(frozen=True)
class BinaryEncoder:
    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, seed: int, num_iterations: int = 10
    ) -> BinaryEncoder:
        """Fit the rotation by alternately binarizing the sample and minimizing the quantization error."""
        centre = np.median(sample, axis=0) if len(sample) else np.zeros(sample.shape[1])
        centred = sample - centre
        directions = centred / np.maximum(
            np.linalg.norm(centred, axis=1, keepdims=True), np.finfo(float).tiny
        )
        rotation = _nearest_orthonormal(
            np.random.default_rng(seed).normal(size=(len(centre), CODE_BITS))
        )
        for _ in range(num_iterations):
            # Add the current rotation to preserve it in directions that a small sample does not span.
            rotation = _nearest_orthonormal(
                directions.T @ np.sign(directions @ rotation) + rotation
            )
        return cls(centre, rotation)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of ``NUM_SUBSTRINGS`` integers."""
        bits = ((vectors - self.centre) @ self.rotation > 0).reshape(
            -1, NUM_SUBSTRINGS, SUBSTRING_BITS
        )
        return (bits @ (1 << np.arange(SUBSTRING_BITS))).astype(np.int16)

    def norms(self, vectors: np.ndarray) -> np.ndarray:
        return np.linalg.norm(vectors - self.centre, axis=1)


@dataclass(frozen=True)
class CellMetadata:
    """Per-cell pivot, maximum Hamming distance from the pivot (``spread``) and number of ``shards``.

    ``norm_range`` holds the minimum and maximum distance of each cell's vectors from the encoder's centre.
    """

    pivots: np.ndarray
    spread: np.ndarray
    shards: np.ndarray
    norm_range: np.ndarray

    def __getitem__(self, key: slice) -> CellMetadata:
        return CellMetadata(
            self.pivots[key],
            self.spread[key],
            self.shards[key],
            self.norm_range[:, key],
        )

    def touched_by(self, code: np.ndarray, radius: float | np.ndarray) -> np.ndarray:
        """Return the cells that may contain a code within ``radius`` of ``code``, using the triangle inequality.

        Pruning relies on every code being within its cell's spread and assigned to its nearest pivot.
        """
        distances = hamming_distance(self.pivots, code)
        return np.flatnonzero(
            np.maximum(distances - self.spread, (distances - distances.min()) / 2)
            <= radius
        )


@dataclass(frozen=True)
class VectorSpace:
    coder: BinaryEncoder
    cells: slice


@dataclass(frozen=True)
class VectorIndex:
    """A vector index. ``rows`` is a stored table of ``vec_id``, ``vector``, ``code``, ``cell`` and ``shard``."""

    spaces: Mapping[int, VectorSpace]
    cells: CellMetadata
    rows: DataFrame


def build_index(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    sample_rows: int = 8192,
    shard_rows: int = 8192,
    max_cells: int = 2048,
    seed: int = 0,
) -> VectorIndex:
    """Fit a rotation and up to ``max_cells`` pivots on at most ``sample_rows`` vectors, then encode every vector.

    Cells are never truncated: each is split into as many shards of about ``shard_rows`` rows as needed.

    The sample and cells are allocated proportionally across vector dimensions. A dimension missing from the sample
    gets a random rotation and a single cell, so the model grows with the number of distinct dimensions.

    Rows are skipped if the id or vector is null, or if the vector is all zeros or has a null or non-finite component.
    Duplicate rows count once. Empty input produces an empty index.
    """
    valid_df = _filter_valid_vectors(vectors, id_column, vector_column)
    counts = dict(valid_df.groupBy(F.size("vector")).count().collect()) or {1: 0}
    total = sum(counts.values())
    sampled = bounded_sample(valid_df, sample_rows, total).toArrow()["vector"]
    samples_by_dim = {
        matrix.shape[1]: matrix for _, matrix in _group_by_dimension(sampled)
    }
    spaces = {}
    pivots = np.zeros((0, NUM_SUBSTRINGS), np.int16)
    for dim, count in sorted(counts.items()):
        sample = samples_by_dim.get(dim, np.zeros((0, dim)))
        encoder = BinaryEncoder.fit(sample, seed)
        dim_pivots = choose_pivots(
            encoder.encode(sample),
            min(math.ceil(count / shard_rows), max_cells * count // (total or 1)),
        )
        spaces[dim], pivots = VectorSpace(
            encoder, slice(len(pivots), len(pivots) + len(dim_pivots))
        ), np.vstack([pivots, dim_pivots])
    encoded_df = materialize(
        _encode_and_assign_cells(valid_df, spaces, pivots), "vector-index"
    )

    spread = np.zeros(len(pivots), int)
    shards = np.ones(len(pivots), int)
    norm_range = np.zeros((2, len(pivots)))
    stats_df = aggregate_by(
        encoded_df,
        ["cell"],
        spread="max(spread)",
        rows="count(*)",
        low="min(norm)",
        high="max(norm)",
    )
    for cell, max_spread, rows, *norms in stats_df.collect():
        spread[cell], shards[cell], norm_range[:, cell] = (
            max_spread,
            math.ceil(rows / shard_rows),
            norms,
        )
    cells = CellMetadata(pivots, spread, shards, norm_range)
    rows = select_columns(
        encoded_df,
        "vec_id",
        "vector",
        "code",
        "cell",
        shard=_assign_shard(cells, "vec_id"),
    )
    return VectorIndex(spaces, cells, rows)


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    margin: float = 1.5,
    block_rows: int = 4096,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``score`` is the Euclidean distance. The Hamming radius expands until it covers, with a safety margin of ``margin``
    standard deviations, the code of any vector that could beat the current k-th result. The number of candidates is
    not capped. Ties are broken by the smaller id, and matches on the query's own id are excluded.

    Only vectors of the query's dimension are candidates; if there are fewer than ``k``, all are returned. Queries that
    :func:`build_index` would skip produce no rows. Rows that share an id are deduplicated by minimum distance.
    """
    valid_df = _filter_valid_vectors(queries, id_column, vector_column).where(
        F.size("vector").isin(list(index.spaces))
    )
    keyed_df = select_columns(
        valid_df, "vector", query_id="vec_id", query="unhex(md5(string(vector)))"
    )
    # Fetch k + 1 results, since each of the queries that share a vector may match itself.
    matches_df = _search_index(
        index, keyed_df.select("query", "vector").distinct(), k + 1, margin, block_rows
    )
    neighbours_df = aggregate_by(
        _top_k_per_query(matches_df, "query", k + 1),
        ["query"],
        found="collect_list(struct(vec_id, score))",
    )
    joined_df = broadcast_or_salted_join(
        keyed_df.drop("vector"),
        materialize(neighbours_df, "neighbours"),
        ["query"],
        ["query_id"],
    )
    return _top_k_per_query(
        joined_df.select("query_id", F.inline("found")).where("vec_id != query_id"),
        "query_id",
        k,
    )


def hamming_distance(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Return the number of bits in which each of ``codes`` differs from ``code``."""
    return np.bitwise_count(codes.view(np.uint64) ^ code.view(np.uint64)).sum(
        axis=1, dtype=np.int64
    )


def choose_pivots(codes: np.ndarray, max_pivots: int) -> np.ndarray:
    """Select between one and ``max_pivots`` distinct codes by farthest-first traversal (Gonzalez, 1985)."""
    if not len(codes):
        return np.zeros((1, NUM_SUBSTRINGS), np.int16)
    pivot_indices = [0]
    distances = hamming_distance(codes, codes[0])
    while len(pivot_indices) < max_pivots and distances.any():
        pivot_indices.append(distances.argmax())
        distances = np.minimum(
            distances, hamming_distance(codes, codes[pivot_indices[-1]])
        )
    return codes[pivot_indices]


def find_nearest_pivots(
    codes: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of and distance to each code's nearest pivot, breaking ties by the lowest index."""
    cells = np.zeros(len(codes), np.int64)
    min_distances = np.full(len(codes), CODE_BITS + 1)
    for cell, pivot in enumerate(pivots):
        distances = hamming_distance(codes, pivot)
        cells[distances < min_distances] = cell
        min_distances = np.minimum(min_distances, distances)
    return cells, min_distances


class MultiIndex:
    """One hash table per substring, mapping substring values to row indices."""

    def __init__(self, codes: np.ndarray):
        values = np.arange(1 << SUBSTRING_BITS)
        self._flips = [
            values[np.bitwise_count(values) == num_bits]
            for num_bits in range(SUBSTRING_BITS + 1)
        ]
        self._tables = np.arange(NUM_SUBSTRINGS) << SUBSTRING_BITS
        self._codes = codes
        buckets = (codes + self._tables).ravel()
        self._rows = np.argsort(buckets, kind="stable") // NUM_SUBSTRINGS
        self._sizes = np.bincount(buckets, minlength=NUM_SUBSTRINGS << SUBSTRING_BITS)
        self._starts = lengths_to_offsets(self._sizes)

    def widening_balls(self, code: np.ndarray):
        """Yield increasing radii, each with all rows within it and their Hamming distances from ``code``."""
        distances = np.full(len(self._codes), np.iinfo(np.int64).max)
        for num_bits, flip_masks in enumerate(self._flips):
            buckets = ((code + self._tables)[:, None] ^ flip_masks).ravel()
            is_probed = np.zeros(len(distances), bool)
            is_probed[
                self._rows[concat_ranges(self._starts[buckets], self._sizes[buckets])]
            ] = True
            new_rows = np.flatnonzero(is_probed & (distances > CODE_BITS))
            distances[new_rows] = hamming_distance(self._codes[new_rows], code)
            radius = NUM_SUBSTRINGS * (num_bits + 1) - 1
            rows_in_radius = np.flatnonzero(distances <= radius)
            yield radius, rows_in_radius, distances[rows_in_radius]


def _search_index(
    index: VectorIndex, queries: DataFrame, k: int, margin: float, block_rows: int
) -> DataFrame:
    """Return ``query``, ``vec_id`` and ``score`` rows that include each distinct query's approximate top ``k``."""
    spaces, cells = index.spaces, index.cells

    def search_block(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(spaces, block, shard, k, margin)

    def probe_shards(probes_df: DataFrame) -> DataFrame:
        block_counts = np.zeros(len(cells.pivots), int)
        for cell, num_probes in probes_df.groupBy("cell").count().collect():
            block_counts[cell] = math.ceil(num_probes / cells.shards[cell] / block_rows)
        num_blocks = constant_array(block_counts)[F.col("cell")]
        group_keys = ["cell", "shard", "block"]
        blocks_df = select_columns(
            probes_df,
            "query",
            "vector",
            "bound",
            "cell",
            "shard",
            block=_hash_bucket("vector", num_blocks),
        )
        replicated_index_df = with_columns(
            index.rows.where(num_blocks > 0), block=_explode_range(num_blocks)
        )
        cogrouped = blocks_df.groupBy(*group_keys).cogroup(
            replicated_index_df.groupBy(*group_keys)
        )
        return cogrouped.applyInArrow(
            search_block, "query binary, vec_id long, score double"
        )

    encoded_df = _encode_and_assign_cells(queries, spaces, cells.pivots)
    assigned_df = materialize(
        select_columns(
            encoded_df,
            "query",
            "vector",
            home="cell",
            first=_assign_shard(cells, "query"),
        ),
        "queries",
    )
    first_pass_df = materialize(
        probe_shards(
            with_columns(assigned_df, cell="home", shard="first", bound=F.lit(math.inf))
        ),
        "first-neighbours",
    )
    bounds_df = aggregate_by(
        first_pass_df, ["query"], bound=f"if(count(*) = {k}, max(score), NULL)"
    )
    bounded_df = assigned_df.join(bounds_df, "query", "left").fillna(
        math.inf, ["bound"]
    )
    routed_df = with_columns(
        bounded_df, cell=F.explode(_candidate_cells(spaces, cells, margin))
    )
    probes_df = with_columns(
        routed_df, shard=_explode_range(constant_array(cells.shards)[F.col("cell")])
    )
    return first_pass_df.union(
        probe_shards(probes_df.where("cell != home OR shard != first"))
    )


def _top_k_per_query(matches_df: DataFrame, query_column: str, k: int) -> DataFrame:
    deduped_df = aggregate_by(matches_df, [query_column, "vec_id"], score="min(score)")
    rank = F.row_number().over(
        Window.partitionBy(query_column).orderBy("score", "vec_id")
    )
    return deduped_df.select(query_column, rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _search_shard(
    spaces: Mapping[int, VectorSpace],
    block: pa.Table,
    shard: pa.Table,
    k: int,
    margin: float,
) -> pa.Table:
    """Search the shard for each query's approximate ``k`` nearest neighbours within its distance ``bound``."""
    schema = pa.schema(
        {"query": pa.binary(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    if not len(block) or not len(shard):
        return schema.empty_table()
    encoder = spaces[len(shard["vector"][0])].coder
    ids = shard["vec_id"].to_numpy()
    vectors = _to_matrix(shard["vector"], len(encoder.centre))
    multi_index = MultiIndex(_to_matrix(shard["code"], NUM_SUBSTRINGS, np.int16))
    norms = encoder.norms(vectors)
    norm_range = np.array([norms.min(), norms.max()])

    queries = _to_matrix(block["vector"], len(encoder.centre))
    query_inputs = zip(
        queries,
        encoder.encode(queries),
        encoder.norms(queries),
        block["bound"].to_numpy(),
        strict=True,
    )
    results = []
    for query_index, (query, code, norm, bound) in enumerate(query_inputs):
        required_radius = _hamming_radius(bound, norm, norm_range, margin)
        for radius, rows, distances in multi_index.widening_balls(code):
            rows = rows[distances <= required_radius]
            best_ids, scores = _top_k_distinct_ids(
                ids[rows], np.sqrt(np.square(vectors[rows] - query).sum(axis=1)), k
            )
            if len(scores) == k and scores[-1] < bound:
                required_radius = _hamming_radius(scores[-1], norm, norm_range, margin)
            if radius >= required_radius:
                break
        within_bound = scores <= bound
        results.append(
            (
                np.full(within_bound.sum(), query_index),
                best_ids[within_bound],
                scores[within_bound],
            )
        )
    query_indices, best_ids, scores = map(np.concatenate, zip(*results, strict=True))
    return pa.table([block["query"].take(query_indices), best_ids, scores], schema)


def _top_k_distinct_ids(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, scores))
    top_indices = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
    return ids[top_indices], scores[top_indices]


def _hamming_radius(
    distance: float, query_norm: float, norm_range: np.ndarray, margin: float
) -> np.ndarray:
    """Return a Hamming radius that covers, with high probability, a vector within ``distance`` of the query.

    The law of cosines bounds the angle between the two centred vectors, and each bit differs with probability
    angle / pi. If the angle is undefined, the radius covers all codes.
    """
    with np.errstate(all="ignore"):
        norm = np.clip(np.sqrt(max(query_norm**2 - distance**2, 0)), *norm_range)
        cosine = (query_norm**2 + norm**2 - distance**2) / (2 * query_norm * norm)
    flip_prob = (
        np.arccos(np.where(np.isfinite(cosine), np.clip(cosine, -1, 1), -1)) / math.pi
    )
    return np.minimum(
        CODE_BITS,
        CODE_BITS * flip_prob
        + margin * np.sqrt(CODE_BITS * flip_prob * (1 - flip_prob)),
    )


def _filter_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    renamed_df = vectors.select(
        F.col(id_column).cast("long").alias("vec_id"),
        F.col(vector_column).alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return renamed_df.where(
        F.col("vec_id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )


def _encode_and_assign_cells(
    df: DataFrame, spaces: Mapping[int, VectorSpace], pivots: np.ndarray
) -> DataFrame:
    """Add ``code``, ``cell``, ``spread`` (Hamming distance to the pivot) and ``norm`` (distance to the centre)."""

    def encode_batch(batch: pa.Array) -> pa.Array:
        codes = np.zeros((len(batch), NUM_SUBSTRINGS), np.int16)
        norms = np.zeros(len(batch))
        cells, spread = np.zeros((2, len(batch)), np.int64)
        for rows, vectors in _group_by_dimension(batch):
            space = spaces[vectors.shape[1]]
            codes[rows], norms[rows] = space.coder.encode(vectors), space.coder.norms(
                vectors
            )
            cells[rows], spread[rows] = find_nearest_pivots(
                codes[rows], pivots[space.cells]
            )
            cells[rows] += space.cells.start
        code_lists = pa.ListArray.from_arrays(
            np.arange(len(codes) + 1, dtype=np.int32) * NUM_SUBSTRINGS, codes.ravel()
        )
        return pa.StructArray.from_arrays(
            [code_lists, cells, spread, norms], ["code", "cell", "spread", "norm"]
        )

    return expand_struct(
        df,
        F.arrow_udf(
            encode_batch, "code array<smallint>, cell long, spread long, norm double"
        )("vector"),
    )


def _candidate_cells(
    spaces: Mapping[int, VectorSpace], cells: CellMetadata, margin: float
) -> Column:
    def route_queries(batch: pa.Array, bounds: pa.Array) -> pa.Array:
        candidates = [None] * len(batch)
        for rows, queries in _group_by_dimension(batch):
            space = spaces[queries.shape[1]]
            space_cells = cells[space.cells]
            for row, code, norm in zip(
                rows,
                space.coder.encode(queries),
                space.coder.norms(queries),
                strict=True,
            ):
                radius = _hamming_radius(
                    bounds[row].as_py(), norm, space_cells.norm_range, margin
                )
                candidates[row] = space.cells.start + space_cells.touched_by(
                    code, radius
                )
        return pa.array(candidates, pa.list_(pa.int64()))

    return F.arrow_udf(route_queries, "array<long>")("vector", "bound")


def _group_by_dimension(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and the matrix of vectors for each distinct dimension."""
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        yield rows, _to_matrix(vectors.take(rows), dim)


def _assign_shard(cells: CellMetadata, key_column: str) -> Column:
    return _hash_bucket(key_column, constant_array(cells.shards)[F.col("cell")])


def _hash_bucket(column: str, num_buckets: Column) -> Column:
    return F.pmod(F.xxhash64(column), num_buckets)


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), count - 1))


def _to_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return combined.flatten().to_numpy().astype(dtype).reshape(len(combined), width)


def _nearest_orthonormal(matrix: np.ndarray) -> np.ndarray:
    u, _, vh = np.linalg.svd(matrix, full_matrices=False)
    return u @ vh
