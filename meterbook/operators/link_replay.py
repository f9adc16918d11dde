"""Replay of link changes in event order, where each success or conflict affects later changes.

Links can only conflict over a cloud user that both might hold, so the event log splits into independent
connected components. Nearly all are tiny and are replayed sequentially. A component too large for one task
is solved across the cluster instead, by fixed-point iteration.
"""

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from meterbook.operators.events import EVENT_ORDER, deduplicate_events, filter_by_kind
from meterbook.operators.graph import find_connected_components, build_star_edges
from meterbook.operators.inventory import USER_KEY
from meterbook.operators.keyed import fan_out_join, skew_join
from meterbook.operators.ordered import add_running_aggregates
from meterbook.sources.scratch import materialize

MAX_STEPS_PER_TASK = 200_000

_MOVE_KEY = ["link_id", "event_id"]
_MOVE_SCHEMA = "link_id BIGINT, event_id BIGINT"


def replay_links(
    links: DataFrame, events: DataFrame, max_steps_per_task: int = MAX_STEPS_PER_TASK
) -> DataFrame:
    """Return the links that remain after all relinks and deletions, with counts of applied and rejected relinks."""
    steps = materialize(_build_steps(links, events))
    component_steps = _find_conflict_components(steps)
    size_flags = component_steps.groupBy("component").agg(
        (count("*") > max_steps_per_task).alias("is_large")
    )
    component_steps = materialize(skew_join(component_steps, size_flags, ["component"]))

    rejected = _find_rejected_sequentially(component_steps.where("NOT is_large"))
    large_components = component_steps.where("is_large")
    if not large_components.isEmpty():
        rejected = rejected.union(_find_rejected_iteratively(large_components))

    flagged_steps = steps.join(
        rejected.withColumn("is_rejected", lit(True)), ["link_id", "event_id"], "left"
    )
    is_applied = isnull("is_rejected")
    latest_values = [
        F.max(_versioned_value(name, is_applied))["value"].alias(name)
        for name in USER_KEY
    ]
    return (
        flagged_steps.groupBy("link_id")
        .agg(
            *latest_values,
            count_if((col("step") == "move") & is_applied).alias("applied"),
            count("is_rejected").alias("rejected"),
            bool_or(col("step") == "remove").alias("is_removed"),
        )
        .where("NOT is_removed")
        .drop("is_removed")
    )


def _versioned_value(name: str, is_applied: Column) -> Column:
    """Wrap an applied step's server or user in a struct with its event order, so that ``max`` returns the latest."""
    return when(
        is_applied & isnotnull(name), struct(*EVENT_ORDER, col(name).alias("value"))
    )


def _build_steps(links: DataFrame, events: DataFrame) -> DataFrame:
    """Build each link's history: a 'start' before all events, its 'move' requests, and an optional final 'remove'."""
    event_position = struct(*EVENT_ORDER)
    service_key = ["client_id", "service_id"]
    deletions = (
        filter_by_kind(events, "service_deleted")
        .groupBy(service_key)
        .agg(F.min(event_position).alias("removed"))
    )
    lifetimes = skew_join(links, deletions, service_key).select("link_id", "removed")
    moves = (
        deduplicate_events(events, ["relink"], "link_id", *USER_KEY)
        .join(lifetimes, "link_id")
        .where(isnull("removed") | (event_position < col("removed")))
        .selectExpr("link_id", "'move' AS step", *EVENT_ORDER, *USER_KEY)
    )
    starts = links.selectExpr("link_id", "'start' AS step", *USER_KEY)
    removals = lifetimes.where("removed IS NOT NULL").selectExpr(
        "link_id", "'remove' AS step", "removed.*"
    )
    return moves.unionByName(starts, allowMissingColumns=True).unionByName(
        removals, allowMissingColumns=True
    )


def _find_conflict_components(steps: DataFrame) -> DataFrame:
    """Return the steps of links that might conflict over a cloud user, labelled with their connected ``component``."""
    link_keys = steps.select(col("link_id").alias("node"), *USER_KEY)
    # A move may leave the server or the user unchanged, so a link might hold any of its users on any of its servers.
    users, servers = (
        link_keys.select("node", name).dropna().distinct()
        for name in ("cloud_user_id", "server_id")
    )
    components = find_connected_components(
        build_star_edges(fan_out_join(servers, users, ["node"]))
    )
    return steps.join(
        materialize(components).withColumnRenamed("node", "link_id"), "link_id"
    )


def _find_rejected_sequentially(steps: DataFrame) -> DataFrame:
    """Find the rejected moves in small components. Each task streams its rows, with state for one component at a time."""

    def replay_partition(batches):
        current_component = None
        for batch in batches:
            rejected_mask = []
            for component, link_id, step, *requested in zip(
                *batch.drop_columns("event_id").to_pydict().values()
            ):
                if component != current_component:
                    current_component = component
                    pair_by_link = {}
                    link_by_pair = {}
                current_pair = pair_by_link.get(link_id, (None, None))
                target_pair = tuple(
                    old if new is None else new
                    for old, new in zip(current_pair, requested)
                )
                rejected_mask.append(link_by_pair.get(target_pair, link_id) != link_id)
                if not rejected_mask[-1]:
                    link_by_pair.pop(current_pair, None)
                    if step != "remove":
                        pair_by_link[link_id], link_by_pair[target_pair] = (
                            target_pair,
                            link_id,
                        )
            yield batch.select(_MOVE_KEY).filter(pa.array(rejected_mask, pa.bool_()))

    sorted_steps = steps.repartition("component").sortWithinPartitions(
        "component", *EVENT_ORDER
    )
    return sorted_steps.select("component", *_MOVE_KEY, "step", *USER_KEY).mapInArrow(
        replay_partition, _MOVE_SCHEMA
    )


def _find_rejected_iteratively(steps: DataFrame) -> DataFrame:
    """Find the rejected moves in components of any size by fixed-point iteration.

    Starts by assuming that nothing is rejected. Each iteration simulates the resulting assignments, range-partitions
    the steps by event order, and corrects each partition sequentially. The earliest wrong decision is always fixed,
    so the loop converges. A chain of conflicts costs one iteration per partition that it crosses, not per link.
    """
    rejected = steps.select(_MOVE_KEY).limit(0)
    while True:
        partitioned_steps = _simulate_steps(steps, rejected).repartitionByRange(
            "component", *EVENT_ORDER
        )
        partitioned_steps = partitioned_steps.sortWithinPartitions(
            "component", *EVENT_ORDER
        )
        previous = rejected
        rejected = materialize(_corrected(partitioned_steps))
        if (
            rejected.union(previous)
            .groupBy(_MOVE_KEY)
            .count()
            .where("count = 1")
            .isEmpty()
        ):
            return rejected


def _simulate_steps(steps: DataFrame, rejected: DataFrame) -> DataFrame:
    """Simulate the moves and removals, assuming that exactly the ``rejected`` moves fail.

    Adds the link's current (server, user) pair as ``held``, its target pair as ``wanted``, and the number of other
    links holding the target as ``holders``.
    """
    flagged_steps = steps.join(
        rejected.withColumn("is_rejected", lit(True)), _MOVE_KEY, "left"
    )
    previous_value_aggs = {
        f"old_{name}": (F.max, _versioned_value(name, isnull("is_rejected")))
        for name in USER_KEY
    }
    pair_columns = {
        "held": array(*[col(f"old_{name}.value") for name in USER_KEY]),
        "wanted": array(*[coalesce(name, f"old_{name}.value") for name in USER_KEY]),
    }
    history = materialize(
        add_running_aggregates(
            flagged_steps,
            ["link_id"],
            EVENT_ORDER,
            previous_value_aggs,
            include_current=False,
        ).withColumns(pair_columns)
    )
    acquisitions = history.where("held <> wanted").selectExpr(
        "link_id", *EVENT_ORDER, "wanted AS pair", "if(is_rejected, 0, 1) AS change"
    )
    releases = history.where(
        "step = 'remove' OR (step = 'move' AND held <> wanted AND is_rejected IS NULL)"
    )
    deltas = acquisitions.union(
        releases.selectExpr("link_id", *EVENT_ORDER, "held", "-1")
    )
    holder_counts = add_running_aggregates(
        deltas,
        ["pair"],
        EVENT_ORDER,
        {"holders": (F.sum, col("change"))},
        include_current=False,
    )
    target_holder_counts = holder_counts.where("change >= 0").select(
        *_MOVE_KEY, "holders"
    )
    return materialize(
        history.where("step <> 'start'").join(target_holder_counts, _MOVE_KEY, "left")
    )


def _corrected(stretches: DataFrame) -> DataFrame:
    """Return the moves whose target is already held. Each task tracks only where it diverges from the simulation."""

    def correct_partition(batches):
        diverged_pairs, holder_deltas = {}, Counter()
        for batch in batches:
            rejected_mask = []
            columns = batch.drop_columns("event_id").to_pydict().values()
            for (
                link_id,
                step,
                was_rejected,
                holder_count,
                assumed_pair,
                assumed_target,
                *requested,
            ) in zip(*columns):
                assumed_pair = tuple(assumed_pair)
                assumed_target = tuple(assumed_target)
                current_pair = diverged_pairs.pop(link_id, assumed_pair)
                target_pair = tuple(
                    old if new is None else new
                    for old, new in zip(current_pair, requested)
                )
                known_holders = (
                    (holder_count or 0) if target_pair == assumed_target else 0
                )
                rejected_mask.append(
                    target_pair != current_pair
                    and known_holders + holder_deltas[target_pair] > 0
                )
                if current_pair != assumed_pair:
                    holder_deltas.update({current_pair: -1, assumed_pair: 1})
                next_pair = current_pair if rejected_mask[-1] else target_pair
                assumed_next_pair = assumed_pair if was_rejected else assumed_target
                if step != "remove" and next_pair != assumed_next_pair:
                    diverged_pairs[link_id] = next_pair
                    holder_deltas.update({next_pair: 1, assumed_next_pair: -1})
            yield batch.select(_MOVE_KEY).filter(pa.array(rejected_mask, pa.bool_()))

    projected = stretches.select(
        *_MOVE_KEY, "step", "is_rejected", "holders", "held", "wanted", *USER_KEY
    )
    return projected.mapInArrow(correct_partition, _MOVE_SCHEMA)
