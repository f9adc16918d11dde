"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, min_by, xxhash64

from meterbook.operators.keyed import skew_join
from meterbook.sources.scratch import materialize


def build_star_edges(memberships: DataFrame) -> DataFrame:
    """Build a star graph for each group, with one edge from every member to the group's smallest node.

    ``memberships`` has a ``node`` column; its other columns form the group key and must not be null.
    """
    group_key = [name for name in memberships.columns if name != "node"]
    hubs = memberships.groupBy(*group_key).agg(F.min("node").alias("other"))
    return skew_join(memberships, hubs, group_key, "inner").select("node", "other")


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of ``edges`` (node, other) with its ``component``, identified by one of its members.

    Each iteration maps every node to the node with the lowest hash among itself and its neighbours. This
    removes a constant fraction of the nodes even from a long chain, so the number of iterations is
    logarithmic and each is smaller than the last. Nodes that have only self-loops are omitted.
    """
    contractions = []
    edges = _simplify_edges(edges)
    while not edges.isEmpty():
        neighbours = edges.selectExpr(
            "stack(4, node, node, node, other, other, node, other, other) AS (node, other)"
        )
        representative = min_by("other", xxhash64("other", lit(len(contractions))))
        mapping = neighbours.groupBy("node").agg(representative.alias("component"))
        contractions.append(mapping)
        edges = _simplify_edges(
            _relabel_and_reverse_edges(
                _relabel_and_reverse_edges(edges, mapping), mapping
            )
        )

    labels = (
        contractions.pop()
        if contractions
        else edges.selectExpr("node", "other AS component")
    )
    for mapping in reversed(contractions):
        final_labels = labels.selectExpr("node AS component", "component AS final")
        labels = skew_join(mapping, final_labels, ["component"]).selectExpr(
            "node", "nvl(final, component) AS component"
        )
    return labels


def _relabel_and_reverse_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Relabel each edge's source and reverse the edge, so that a second call relabels the other endpoint."""
    return skew_join(edges, mapping, ["node"], "inner").selectExpr(
        "other AS node", "component AS other"
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    return materialize(normalized.where("node <> other").distinct())
