"""Near-duplicate vector detection using spherical-cap filters (Becker, Ducas, Gama and Laarhoven, SODA 2016).

A filter is a direction, and a vector passes it if their inner product exceeds the cap height. The billions of
directions form a random product code, so a vector's matching filters can be enumerated without testing them all.
Vectors are joined on their filter keys, and every edge is verified by its cosine similarity or an angle bound.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    first,
    lit,
    monotonically_increasing_id,
)

from meterbook.llm.arrays import lengths_to_offsets, expand_ranges, splitmix64
from meterbook.llm.families import (
    CENTRALITY_EXPR,
    choose_anchors,
    compare_visits,
    find_star_components,
    plan_visits,
    filter_shared_postings,
)
from meterbook.llm.frames import materialize, settled
from meterbook.llm.packing import BLOCK_SCHEMA, estimate_bucket_count
from meterbook.llm.sieve import pack_postings, drop_singleton_postings
from meterbook.llm.vector_cores import (
    anchor_angle,
    to_anchor_columns,
    compute_core_radius,
    prune_by_bounds,
    assign_families,
    iter_scaled_matrices,
    split_large_fringes,
    iter_tile_cosines,
)
from meterbook.operators.keyed import skew_join

TILE_VECTORS = 1024
_DECODE_BATCH_SIZE = 512
_MIN_BLOCK_WIDTH = 16
# Approximate number of filters a vector passes per code. Only used to estimate the bucket count.
_FILTER_HITS_PER_CODE = 16


@dataclass(frozen=True)
class FilterConfig:
    """Configuration for ``codes`` independent product codes with ``codewords ** blocks`` directions each.

    More codes or a wider ``margin`` improve recall at the threshold. Each extra block makes collisions between
    unrelated vectors about ``codewords`` times less likely; add one above roughly 100 million vectors per label.
    """

    codes: int = 5
    blocks: int = 4
    codewords: int = 256
    margin: float = 1.25
    seed: int = 0


class ProductCode:
    """A product code whose directions combine one random unit codeword per block of a randomly rotated space.

    The cap height is calibrated so that about a sixth of all vectors reach it with their nearest direction. To give
    every vector enough filters, its effective height is always at least ``margin`` below its best score. The
    margin is expressed in units of the typical score difference between two vectors at ``min_cosine``.
    """

    def __init__(
        self, dimensions: int, filters: FilterConfig, code_index: int, min_cosine: float
    ):
        rng = np.random.default_rng([filters.seed, code_index, dimensions])
        block_width = max(-(-dimensions // filters.blocks), _MIN_BLOCK_WIDTH)
        self.rotation = np.linalg.qr(
            rng.normal(size=(block_width * filters.blocks, dimensions))
        )[0].T
        self.codewords = rng.normal(
            size=(filters.blocks, block_width, filters.codewords)
        )
        self.codewords /= np.linalg.norm(self.codewords, axis=1, keepdims=True)
        self.margin = filters.margin * sqrt(
            2 * (1 - min_cosine) / (block_width * filters.blocks)
        )
        samples = rng.normal(size=(_DECODE_BATCH_SIZE, dimensions))
        best_scores = (
            self.scores(samples / np.linalg.norm(samples, axis=1, keepdims=True))
            .max(axis=2)
            .sum(axis=0)
        )
        self.height = best_scores.mean() + best_scores.std()

    def scores(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return inner products indexed by block, vector and codeword. A direction's score sums over its codewords."""
        rotated = (unit_vectors @ self.rotation).reshape(
            len(unit_vectors), len(self.codewords), -1
        )
        return np.ascontiguousarray(rotated.transpose(1, 0, 2)) @ self.codewords

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all (row, direction) pairs above the cap height, pruning infeasible prefixes block by block."""
        scores = self.scores(unit_vectors)
        best_scores = scores.max(axis=2, keepdims=True)
        max_loss = np.maximum(best_scores.sum(axis=0) - self.height, self.margin)
        rows = np.arange(len(unit_vectors))
        directions = np.zeros(len(unit_vectors), np.int64)
        slack = max_loss.ravel()
        for losses in best_scores - scores:
            candidate_rows, candidate_words = np.nonzero(losses <= max_loss)
            counts = np.bincount(candidate_rows, minlength=len(unit_vectors))
            prefix_idx = np.repeat(np.arange(len(rows)), counts[rows])
            word_idx = candidate_words[
                expand_ranges(lengths_to_offsets(counts)[rows], counts[rows])
            ]
            slack = slack[prefix_idx] - losses[rows[prefix_idx], word_idx]
            prefix_idx = prefix_idx[slack >= 0]
            word_idx = word_idx[slack >= 0]
            slack = slack[slack >= 0]
            rows = rows[prefix_idx]
            directions = directions[prefix_idx] * losses.shape[1] + word_idx
        return rows, directions


@settled
def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    filters: FilterConfig = FilterConfig(),
    tile_vectors: int = TILE_VECTORS,
) -> DataFrame:
    """Return vec_id, n_links, component_id and kept for each row of ``vectors`` (vec_id, embedding, label).

    Two vectors match if they have the same label and length and their double-precision cosine similarity is at least
    ``min_cosine``. A row never matches if its label is null, or if its vector is null, empty, zero, or has a null
    or non-finite element. Duplicate rows are treated as separate vectors and match each other. ``component_id`` is
    the smallest id in the connected component (null if it has none), and ``kept`` is true if that is the row's id.
    Empty input produces empty output.
    """
    if not 0 < min_cosine < 1:
        raise ValueError("min_cosine must lie between 0 and 1")
    fingerprinted_df = _with_space_and_fingerprint(vectors)
    distinct_df = materialize(
        fingerprinted_df.where("space IS NOT NULL")
        .groupBy("fingerprint", "space")
        .agg(
            F.min("vec_id").alias("first_id"),
            count("*").alias("copies"),
            first("vector").alias("vector"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    shared_postings = filter_shared_postings(
        _build_postings(distinct_df, filters, min_cosine)
    )
    node_keys = materialize(
        shared_postings.groupBy("node").agg(
            collect_list("key").alias("keys"), expr(CENTRALITY_EXPR)
        )
    )
    members = split_large_fringes(
        _build_members(distinct_df, node_keys, min_cosine), min_cosine, tile_vectors
    )
    edges = _find_edges(
        assign_families(members, min_cosine),
        to_anchor_columns(distinct_df),
        min_cosine,
        tile_vectors,
    )

    degrees = edges.groupBy("node").agg(F.sum("partners").alias("partners"))
    components = materialize(
        find_star_components(edges)
        .join(degrees, "node", "left")
        .join(distinct_df.drop("vector"), "node")
    )
    min_ids = components.groupBy("component").agg(F.min("first_id").alias("earliest"))
    components = skew_join(
        components.select("node", "component", "partners"),
        min_ids,
        ["component"],
        "inner",
    )
    results = distinct_df.join(components, "node", "left").selectExpr(
        "fingerprint",
        "copies - 1 + nvl(partners, 0) AS n_links",
        "nvl(earliest, first_id) AS component_id",
    )
    return (
        fingerprinted_df.join(results, "fingerprint", "left")
        .selectExpr(
            "vec_id",
            "nvl(n_links, 0) AS n_links",
            "nvl(component_id, vec_id) AS component_id",
        )
        .withColumn("kept", expr("vec_id <=> component_id"))
    )


def _with_space_and_fingerprint(vectors: DataFrame) -> DataFrame:
    """Add a ``space`` blocking key and a ``fingerprint`` shared by exact duplicates. Both are null for invalid rows.

    Single-precision vectors are stored and shuffled as is, and upcast only for arithmetic.
    """
    dtype = (
        "float"
        if vectors.select("embedding").dtypes[0][1] == "array<float>"
        else "double"
    )
    # array_contains returns null if there is no match and the array has a null, so this also rejects null elements.
    has_no_nan = f"NOT array_contains(vector, {dtype}('nan'))"
    max_abs = "greatest(array_max(vector), -array_min(vector))"
    is_valid = f"label IS NOT NULL AND {has_no_nan} AND {max_abs} > 0 AND {max_abs} < double('inf')"
    fingerprint = (
        "struct(xxhash64(1, space, vector) AS high, xxhash64(2, space, vector) AS low)"
    )
    return (
        vectors.selectExpr(
            "bigint(vec_id) AS vec_id",
            f"cast(embedding AS array<{dtype}>) AS vector",
            "label",
        )
        .selectExpr(
            "vec_id",
            "vector",
            f"if({is_valid}, concat(size(vector), ':', string(label)), NULL) AS space",
        )
        .withColumn("fingerprint", expr(f"if(space IS NULL, NULL, {fingerprint})"))
    )


def _build_postings(
    distinct_df: DataFrame, filters: FilterConfig, min_cosine: float
) -> DataFrame:
    """Return a (node, key) posting for each filter that a vector shares with another vector in the same space."""
    num_buckets = estimate_bucket_count(
        distinct_df, lit(filters.codes * _FILTER_HITS_PER_CODE)
    )

    def iter_filter_hits(
        batch: pa.RecordBatch, code_cache: dict[int, list[ProductCode]]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for offset in range(0, len(batch), _DECODE_BATCH_SIZE):
            for rows, matrix, norms in iter_scaled_matrices(
                batch["vector"].slice(offset, _DECODE_BATCH_SIZE)
            ):
                if (dim := matrix.shape[1]) not in code_cache:
                    code_cache[dim] = [
                        ProductCode(dim, filters, code_index, min_cosine)
                        for code_index in range(filters.codes)
                    ]
                for code_index, code in enumerate(code_cache[dim]):
                    hit_rows, directions = code.decode(matrix / norms[:, None])
                    yield offset + rows[
                        hit_rows
                    ], directions * filters.codes + code_index

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code_cache: dict[int, list[ProductCode]] = {}
        for batch in filter(len, batches):
            rows, directions = map(
                np.concatenate, zip(*iter_filter_hits(batch, code_cache))
            )
            keys = batch["space_hash"].to_numpy()[rows] ^ splitmix64(
                directions.view(np.uint64)
            ).view(np.int64)
            yield pack_postings(batch["node"].to_numpy()[rows], keys, num_buckets)

    blocks = distinct_df.selectExpr(
        "node", "xxhash64(space) AS space_hash", "vector"
    ).mapInArrow(decode_batches, BLOCK_SCHEMA)
    return materialize(drop_singleton_postings(blocks))


def _build_members(
    distinct_df: DataFrame, posted: DataFrame, min_cosine: float
) -> DataFrame:
    """Assign an anchor to each vector in ``posted`` and flag the core members.

    Vectors within half the threshold angle of their anchor all match each other and form its core.
    """
    members = (
        choose_anchors(posted)
        .join(posted, "node")
        .join(distinct_df, "node")
        .join(to_anchor_columns(distinct_df), "anchor")
    )
    members = members.select(
        "node",
        "keys",
        "anchor",
        anchor_angle().alias("angle"),
        "space",
        "vector",
        "copies",
    )
    return materialize(
        members.withColumn("core", col("angle") <= compute_core_radius(min_cosine))
    )


def _find_edges(
    members: DataFrame, anchors: DataFrame, min_cosine: float, tile_vectors: int
) -> DataFrame:
    """Return star edges (node, hub) that preserve the connected components of the similarity graph.

    Summing ``partners`` per node gives the number of rows it matches, excluding its exact duplicates.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        return pa.concat_tables(
            _tile_links(*tile_args, cosines >= min_cosine)
            for *tile_args, cosines in iter_tile_cosines(tile)
        )

    visits, bound_edges = prune_by_bounds(
        members, materialize(plan_visits(members, 1)), anchors, min_cosine, tile_vectors
    )
    tile_edges = compare_visits(
        members,
        visits,
        tile_vectors,
        compare_tile,
        "node long, hub long, partners long",
    )
    core_members = members.where("core").select("node", "anchor", "copies")
    core_sizes = core_members.groupBy("anchor").agg(F.sum("copies").alias("total"))
    core_edges = skew_join(core_members, core_sizes, ["anchor"], "inner").selectExpr(
        "node", "anchor", "total - copies"
    )
    return materialize(tile_edges.union(core_edges).union(bound_edges))


def _tile_links(
    tile: pa.Table, probe_idx: np.ndarray, build_idx: np.ndarray, is_match: np.ndarray
) -> pa.Table:
    """Count the matches between a tile's probe and build sides, and reduce them to spanning star edges."""
    nodes, family, copies = (
        tile[name].to_numpy() for name in ("node", "family", "copies")
    )
    is_match &= (family[probe_idx, None] != family[build_idx]) | (
        nodes[probe_idx, None] < nodes[build_idx]
    )
    match_counts = np.zeros(len(nodes), np.int64)
    match_counts[probe_idx], match_counts[build_idx] = (
        is_match @ copies[build_idx],
        copies[probe_idx] @ is_match,
    )

    unique_nodes, node_idx = np.unique(nodes, return_inverse=True)
    left, right = np.nonzero(is_match)
    hubs = unique_nodes[
        _find_component_roots(
            len(unique_nodes), node_idx[probe_idx][left], node_idx[build_idx][right]
        )[node_idx]
    ]
    return pa.table({"node": nodes, "hub": hubs, "partners": match_counts}).filter(
        match_counts > 0
    )


def _find_component_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the lowest index in each index's connected component, given the edges (left, right)."""
    roots = np.arange(size)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots
