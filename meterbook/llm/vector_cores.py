"""Count similarity links within large groups of similar vectors without an all-pairs comparison.

Angular distance satisfies the triangle inequality, so all vectors within half the threshold angle of an anchor are
linked to each other. These form a *core*; the rest of the anchor's group is its *fringe*. A query vector
(``visitor``) links to either all or none of a core if its angle to the anchor differs from the threshold by more than
the core's radius. A core's dense *centre* is bounded separately so that a few outliers cannot inflate its radius.
Only pairs that these bounds cannot resolve are compared directly in a tile.
"""

from collections.abc import Iterator
from math import acos, cos

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    when,
)

from meterbook.llm.arrays import flatten_lists
from meterbook.llm.families import with_family_id, with_fringe_samples
from meterbook.llm.frames import materialize
from meterbook.operators.keyed import skew_join

# Safety margin between every bound and the threshold angle, in radians. Rounding error is far smaller.
_TOLERANCE = 1e-5
# Maximum number of cores split from one fringe, since each adds a comparison for every other vector in the group.
_CORES_PER_FRINGE = 32
# Radius of a core's centre, as a fraction of the threshold angle.
_CENTRE_FRACTION = 1 / 16


def iter_scaled_matrices(
    vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (row indices, matrix, norms) per vector length, scaling rows by powers of two to avoid overflow."""
    values, offsets = flatten_lists(vectors)
    values = values.to_numpy()
    lengths = np.diff(offsets)
    for length in np.unique(lengths):
        row_indices = np.flatnonzero(lengths == length)
        matrix = values[offsets[row_indices, None] + np.arange(length)].astype(
            np.float64
        )
        matrix = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        yield row_indices, matrix, np.linalg.norm(matrix, axis=1)


def iter_tile_cosines(
    tile: pa.Table,
) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (rows, query indices, candidate indices, cosine similarity matrix) for each vector space in a tile."""
    for space in tile["space"].unique():
        rows = tile.filter(pc.equal(tile["space"], space))
        _, matrix, norms = next(iter_scaled_matrices(rows["vector"].combine_chunks()))
        is_query = rows["visitor"].to_numpy()
        query_idx = np.flatnonzero(is_query)
        candidate_idx = np.flatnonzero(~is_query)
        dot_products = matrix[query_idx] @ matrix[candidate_idx].T
        yield rows, query_idx, candidate_idx, dot_products / np.outer(
            norms[query_idx], norms[candidate_idx]
        )


def compute_core_radius(min_cosine: float) -> float:
    """Return the angle from an anchor within which all vectors are guaranteed to link to each other."""
    return acos(min_cosine) / 2 - _TOLERANCE


def assign_families(members: DataFrame, min_cosine: float) -> DataFrame:
    """Assign separate ``family`` IDs to each anchor's centre, outer core and fringe."""
    is_outer_core = col("core") & (col("angle") > _CENTRE_FRACTION * acos(min_cosine))
    return with_family_id(
        members.withColumns({"tier": is_outer_core.cast("int"), "weight": lit(1)})
    )


def to_anchor_columns(vectors: DataFrame) -> DataFrame:
    """Select node, space and vector under the column names that ``anchor_angle`` expects."""
    return vectors.selectExpr(
        "node AS anchor", "space AS anchor_space", "vector AS anchor_vector"
    )


def anchor_angle() -> Column:
    """Return the angle between ``vector`` and ``anchor_vector``, or infinity if they are in different spaces."""

    @arrow_udf("double")
    def compute_angle(vectors: pa.Array, anchors: pa.Array) -> pa.Array:
        cosines = np.zeros(len(vectors))
        for (rows, left, left_norms), (_, right, right_norms) in zip(
            iter_scaled_matrices(vectors), iter_scaled_matrices(anchors)
        ):
            cosines[rows] = (left * right).sum(axis=1) / (left_norms * right_norms)
        return pa.array(np.arccos(cosines.clip(-1, 1)))

    angle = compute_angle(
        "vector", expr("if(space = anchor_space, anchor_vector, vector)")
    )
    return when(expr("space = anchor_space"), angle).otherwise(float("inf"))


def split_large_fringes(
    members: DataFrame, min_cosine: float, tile_vectors: int
) -> DataFrame:
    """Return ``members`` with the dense clusters of each fringe larger than one tile promoted to separate cores.

    In each such group, all vectors outside the centre are compared with one tile of candidate anchors (``scout``)
    sampled from those vectors. Each is assigned to the first candidate whose centre would contain it. Failing that, a
    fringe vector is assigned to the first candidate whose core would contain it. Candidates with enough assignments
    become anchors. All other vectors keep their current anchor, so sampling never drops a link.
    """
    centre_radius = _CENTRE_FRACTION * acos(min_cosine)
    non_centre = members.where(~col("core") | (col("angle") > centre_radius)).drop(
        "keys"
    )
    sizes = non_centre.groupBy("anchor").agg(
        count("*").alias("total"), count_if(~col("core")).alias("outside")
    )
    large_groups = sizes.where(col("outside") > tile_vectors).selectExpr(
        "anchor", "total", "total AS fringe"
    )
    if compute_core_radius(min_cosine) <= centre_radius or large_groups.isEmpty():
        return members
    centre_cosine = cos(centre_radius)
    core_cosine = cos(compute_core_radius(min_cosine))

    def assign_to_candidates(tile: pa.Table) -> pa.Table:
        results = []
        for rows, query_idx, candidate_idx, cosines in iter_tile_cosines(
            tile.sort_by("node")
        ):
            is_fringe = ~rows["core"].to_numpy()[query_idx, None]
            priority = np.where(
                cosines > centre_cosine, np.int8(2), is_fringe & (cosines > core_cosine)
            )
            matched_idx = np.flatnonzero(priority.any(axis=1))
            best_idx = (
                priority[matched_idx].argmax(axis=1)
                if len(matched_idx)
                else matched_idx
            )
            angles = np.arccos(cosines[matched_idx, best_idx].clip(-1, 1))
            matches = rows.select(["node", "fringe"]).take(query_idx[matched_idx])
            matches = matches.append_column(
                "scout", rows["node"].take(candidate_idx[best_idx])
            )
            results.append(matches.append_column("scout_angle", pa.array(angles)))
        return pa.concat_tables(results)

    large_group_members = skew_join(non_centre, large_groups, ["anchor"], "inner")
    tiles = with_fringe_samples(large_group_members, tile_vectors, 0).groupBy(
        "anchor", "turn"
    )
    assignments = materialize(
        tiles.applyInArrow(
            assign_to_candidates,
            "node long, fringe long, scout long, scout_angle double",
        )
    )
    new_anchors = (
        assignments.groupBy("scout", "fringe")
        .count()
        .where(f"{_CORES_PER_FRINGE} * count >= fringe")
    )
    reassignments = skew_join(
        assignments.drop("fringe"), new_anchors, ["scout"], "left_semi"
    )
    updated_cols = {
        "anchor": coalesce("scout", "anchor"),
        "angle": coalesce("scout_angle", "angle"),
        "core": expr("core OR scout IS NOT NULL"),
    }
    return materialize(
        members.join(reassignments, "node", "left")
        .withColumns(updated_cols)
        .select(members.columns)
    )


def prune_by_bounds(
    members: DataFrame,
    probes: DataFrame,
    anchors: DataFrame,
    min_cosine: float,
    tile_vectors: int,
) -> tuple[DataFrame, DataFrame]:
    """Resolve ``probes`` (node, host) against large cores using each core's radius.

    Returns the unresolved probes and the links (node, hub, partners) from the resolved ones. Cores of up to a quarter
    of a tile are skipped, because direct comparison is cheaper than checking their bounds.
    """
    cores = members.where("core").withColumnRenamed("family", "host")
    core_bounds = cores.groupBy("host", "anchor").agg(
        count("*").alias("size"),
        F.max("angle").alias("radius"),
        F.sum("copies").alias("total"),
    )
    core_bounds = core_bounds.where(4 * col("size") > tile_vectors)
    if core_bounds.isEmpty():
        return probes, cores.select("node", "anchor", "copies").limit(0)

    queries = probes.join(members.select("node", "space", "vector", "copies"), "node")
    with_angles = skew_join(
        queries, core_bounds.join(anchors, "anchor"), ["host"], "inner"
    ).withColumn("angle", anchor_angle())
    margin = acos(min_cosine) - col("angle")
    resolved = with_angles.where(F.abs(margin) > col("radius") + _TOLERANCE)
    resolved = materialize(
        resolved.select(
            "node", "host", "anchor", "copies", "total", (margin > 0).alias("linked")
        )
    )

    linked = resolved.where("linked")
    incoming_counts = linked.groupBy("host").agg(F.sum("copies").alias("received"))
    core_links = skew_join(cores, incoming_counts, ["host"], "inner").select(
        "node", "anchor", "received"
    )
    unresolved = materialize(probes.join(resolved, ["node", "host"], "left_anti"))
    return unresolved, linked.select("node", "anchor", "total").union(core_links)
