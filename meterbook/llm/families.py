"""Similarity join on shared keys without enumerating all candidate pairs.

A similarity join indexes each item (a node) under a set of keys and compares the nodes that share keys.
The number of pairs is quadratic in the size of a duplicate cluster, so this module works as follows instead:

1. Each node selects the most central node it shares a key with as its *anchor*, and is compared with it.
2. An anchor's nodes form two *families*: the *core*, close enough to the anchor to be connected without pairwise
   comparison, and the *fringe*. Both are split by *tier*, which encodes a lower bound on a node's distance from
   all other nodes. Two nodes whose tiers sum to ``NUM_TIERS`` or more cannot match.
3. A node probes (*visits*) its own family and each larger family it shares enough keys with, unless both belong
   to the same core or their tiers rule out a match.
4. A family (the build side) is compared with its visitors (the probe side) in *tiles* of bounded size, which
   return only spanning edges.

Any two nodes that share enough keys and can match are therefore in the same core or compared in a tile, regardless
of the anchors chosen. A core of any size takes linear work, as do the upper tiers among themselves. Only the rest of
a large fringe is replicated, once per tile it is compared in. When only connectivity matters, ``grow_cores`` first
moves most of a large fringe into cores.
"""

from collections.abc import Callable
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from meterbook.llm.frames import materialize
from meterbook.operators.graph import find_connected_components
from meterbook.operators.keyed import skew_join

STAR_EDGE_SCHEMA = "node long, hub long"
# Aggregate over a node's shared postings. It is highest for the original in a cluster of modified copies.
CENTRALITY_EXPR = "sum(floor(16 * log2(holders))) AS centrality"
NUM_TIERS = 4
# Sample a fringe that fills more than this many tiles, and repeat while each pass leaves at most this fraction of it.
_SAMPLING_THRESHOLD_TILES = 2
_REMAINING_FRACTION = 0.75


def filter_shared_postings(postings: DataFrame) -> DataFrame:
    """Keep the postings (node, key) whose key occurs more than once, adding that count as ``holders``."""
    key_counts = (
        postings.groupBy("key").agg(F.count("*").alias("holders")).where("holders > 1")
    )
    return skew_join(postings, key_counts, ["key"], "inner")


def choose_anchors(posted: DataFrame) -> DataFrame:
    """Return the ``anchor`` for each row of ``posted`` (node, centrality, keys)."""
    postings = posted.selectExpr("node", "centrality", "explode(keys) AS key")
    hubs = postings.groupBy("key").agg(expr("max(struct(centrality, node)) AS hub"))
    candidates = skew_join(postings.drop("centrality"), hubs, ["key"], "inner")
    return candidates.groupBy("node").agg(expr("max(hub).node AS anchor"))


def grow_cores(
    members: DataFrame, tile_weight: int, find_edges: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Return ``members`` with each well-connected part of a large fringe contracted into a core.

    Loose near-duplicates each match a few others but rarely the anchor, so a large fringe is first compared with one
    block sampled from its group, which takes linear work. Each connected component of the edges (node, hub) from
    ``find_edges`` becomes a core if it has enough weight or includes a core member. The rest is compared with new
    samples while it shrinks geometrically, then goes to ``compare_in_tiles`` as usual, so sampling cannot lose an edge.
    The caller must add an edge from each core member to its anchor, both before and after this call.
    """
    members = members.withColumn("origin", col("anchor"))
    previous_weights = None
    for iteration in count():
        groups = members.groupBy("origin").agg(
            expr("sum(if(core, 0, weight)) AS fringe"), F.sum("weight").alias("total")
        )
        groups = groups.where(col("fringe") > _SAMPLING_THRESHOLD_TILES * tile_weight)
        if previous_weights is not None:
            groups = (
                groups.join(previous_weights, "origin")
                .where(f"fringe <= {_REMAINING_FRACTION} * earlier")
                .drop("earlier")
            )
        if (groups := materialize(groups)).isEmpty():
            return members.drop("origin")
        group_members = members.drop("keys").join(groups, "origin")
        edges = (
            with_fringe_samples(group_members, tile_weight, iteration)
            .groupBy("origin", "turn")
            .applyInArrow(find_edges, STAR_EDGE_SCHEMA)
        )
        cores = _find_contractible_components(
            group_members,
            materialize(edges.union(build_core_edges(group_members))),
            tile_weight,
        )
        updates = {
            "anchor": coalesce("component", "anchor"),
            "core": expr("core OR component IS NOT NULL"),
        }
        members = materialize(
            members.join(cores, "node", "left").withColumns(updates).drop("component")
        )
        previous_weights = groups.selectExpr("origin", "fringe AS earlier")


def build_core_edges(members: DataFrame) -> DataFrame:
    """Return an edge (node, hub) from each core member to its anchor."""
    return members.where("core AND node <> anchor").selectExpr("node", "anchor AS hub")


def with_fringe_samples(
    group_members: DataFrame, tile_weight: int, seed: int
) -> DataFrame:
    """Split each group's fringe into tile-sized probe partitions (``turn``) and replicate a tile-sized sample to each."""
    num_partitions, num_blocks = (
        ceil(col(weight_col) / tile_weight) for weight_col in ("fringe", "total")
    )
    probe_df = group_members.where("NOT core").withColumn(
        "turn", pmod(F.hash("node"), num_partitions)
    )
    sample_df = group_members.where(pmod(xxhash64("node", lit(seed)), num_blocks) == 0)
    sample_df = sample_df.withColumn(
        "turn", explode(sequence(lit(0), num_partitions - 1))
    )
    return probe_df.withColumn("visitor", lit(True)).unionByName(
        sample_df.withColumn("visitor", lit(False))
    )


def _find_contractible_components(
    group_members: DataFrame, edges: DataFrame, tile_weight: int
) -> DataFrame:
    """Return (node, component) for components that have a core member or at least a quarter of ``tile_weight``.

    Smaller components stay in the fringe, since many small families would add more visits than they save.
    """
    components = materialize(
        find_star_components(edges).join(
            group_members.select("node", "core", "weight"), "node"
        )
    )
    eligibility = components.groupBy("component").agg(
        expr(f"any(core) OR 4 * sum(weight) >= {tile_weight} AS is_solid")
    )
    return skew_join(
        components, eligibility.where("is_solid"), ["component"], "left_semi"
    ).select("node", "component")


def compare_in_tiles(
    members: DataFrame,
    min_shared: int,
    tile_weight: int,
    compare: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to every tile of ``members`` (node, keys, anchor, core, tier, weight, and payload columns).

    A tile holds build-side nodes from one family and probe-side nodes flagged by ``visitor``, each side up to about
    ``tile_weight``. A pair from different families is compared at most once; a pair within one fringe is compared
    once in each direction.
    """
    members = with_family_id(members)
    return compare_visits(
        members,
        materialize(plan_visits(members, min_shared)),
        tile_weight,
        compare,
        schema,
    )


def with_family_id(members: DataFrame) -> DataFrame:
    """Add a ``family`` id that encodes each member's anchor, core flag and tier."""
    return members.withColumn(
        "family", expr(f"{NUM_TIERS} * (2 * anchor + int(core)) + tier")
    )


def compare_visits(
    members: DataFrame,
    visits: DataFrame,
    tile_weight: int,
    compare: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Like ``compare_in_tiles``, but take explicit ``visits`` so callers can prune the output of ``plan_visits``."""
    tile_grid = visits.groupBy("host").agg(
        ceil(F.max("host_weight") / tile_weight).alias("blocks"),
        ceil(F.sum("weight") / tile_weight).alias("turns"),
    )
    assignments = members.selectExpr(
        "node", "family AS host", "false AS visitor"
    ).union(visits.selectExpr("node", "host", "true"))
    return (
        skew_join(assignments, tile_grid, ["host"], "inner")
        .join(members.drop("keys"), "node")
        .withColumn(
            "block",
            expr(
                "explode(if(visitor, sequence(0, blocks - 1), array(pmod(hash(node), blocks))))"
            ),
        )
        .withColumn(
            "turn",
            expr(
                "explode(if(visitor, array(pmod(hash(node), turns)), sequence(0, turns - 1)))"
            ),
        )
        .groupBy("host", "block", "turn")
        .applyInArrow(compare, schema)
    )


def plan_visits(members: DataFrame, min_shared: int) -> DataFrame:
    """Return the candidate (node, host family) pairs that share at least ``min_shared`` keys, with the key count."""
    family_weights = members.groupBy("family").agg(
        F.sum("weight").alias("family_weight")
    )
    postings = skew_join(
        members.select("node", "keys", "family", "core", "weight"),
        family_weights,
        ["family"],
        "inner",
    )
    postings = postings.withColumn("key", explode("keys")).drop("keys")
    family_keys = postings.selectExpr(
        "key", "family AS host", "family_weight AS host_weight"
    ).distinct()
    return (
        skew_join(postings, family_keys, ["key"], "inner")
        .where("(family_weight, family) <= (host_weight, host)")
        .where(f"NOT (core AND family DIV {NUM_TIERS} = host DIV {NUM_TIERS})")
        .where(f"family % {NUM_TIERS} + host % {NUM_TIERS} < {NUM_TIERS}")
        .groupBy("node", "weight", "host", "host_weight")
        .count()
        .where(col("count") >= min_shared)
    )


def find_star_components(edges: DataFrame) -> DataFrame:
    """Return the connected ``component`` of every node and hub in ``edges`` (node, hub).

    The edges form stars, so only the much smaller set of hubs goes through graph contraction.
    """
    edges = edges.selectExpr("stack(2, node, hub, hub, hub) AS (node, hub)")
    min_hubs = materialize(edges.groupBy("node").agg(F.min("hub").alias("other")))
    hub_components = find_connected_components(
        edges.join(min_hubs, "node").selectExpr("hub AS node", "other")
    )
    labelled = skew_join(
        min_hubs, hub_components.withColumnRenamed("node", "other"), ["other"]
    )
    return labelled.selectExpr("node", "nvl(component, other) AS component")
