"""Build a prefix trie over a table of conversations to measure the savings of training on shared prefixes only once.

Texts are reduced to fingerprints at scan time and never shuffled. The trie is partitioned into *branches*: complete
subtrees with a bounded number of turns, which Spark tasks build as z-fast tries. Usually each first turn has one
branch. If that branch would be too large, as with a common system prompt, it is split at deeper levels until it fits.
The nodes above the branches form the *trunk*. Their metrics are aggregated from the branch results, so no task ever
holds all members of a hot node or all turns of a very long conversation.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    regexp_count,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from meterbook.llm.arrays import (
    mark_group_starts,
    flatten_lists,
    list_array,
    lengths_to_offsets,
)
from meterbook.llm.frames import WHITE_SPACE, materialize
from meterbook.llm.z_fast_trie import ZFastTrie
from meterbook.operators.keyed import semi_join, anti_join, skew_join
from meterbook.operators.ordered import add_row_number, add_running_aggregates

BRANCH_TURNS = 512
NODE_KEY_COLUMNS = ["conv_id", "depth"]

_NODE_COLUMNS = [
    *NODE_KEY_COLUMNS,
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "content",
]
# A fingerprint consists of two independent 64-bit hashes.
_HASH_HALVES = ("high", "low")
# IDs are concatenated in blocks of at most 2 ** 12 before hashing.
_ID_BLOCK_BITS = 12
_DIGESTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class PrefixTrie:
    """A trie in which each node is a distinct prefix of turns, and its members are the conversations with that prefix.

    ``nodes`` is keyed by the smallest member's conv_id and the depth. It has parent_conv_id, n_convs and n_children,
    plus the subtree totals n_leaves and saved_tokens (the word count of each node's last turn times n_convs - 1).
    ``ends`` maps each conversation (``member``) to the conv_id and depth of its terminal node.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_turns(self, turns: DataFrame) -> DataFrame:
        """Join each node to the role and text of its last turn. ``turns`` must be the trie's original input."""
        role, text = _role_and_text()
        texts = turns.select(
            col("conv_id").cast("long"),
            _content_fingerprint().alias("content"),
            role,
            text,
        )
        join_keys = ["conv_id", "content"]
        return skew_join(self.nodes, texts.dropDuplicates(join_keys), join_keys).drop(
            "content"
        )

    def end_digests(self) -> DataFrame:
        """Return ``ends_sha256`` per terminal node: a hash of the sorted, comma-separated IDs that end there.

        The hash cannot be parallelized, but it is updated block by block, so a node's IDs are never all in memory.
        """

        def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            blocks = (
                row for batch in batches for row in zip(*batch.to_pydict().values())
            )
            for node_key, node_blocks in groupby(blocks, key=lambda block: block[:2]):
                digest, separator = hashlib.sha256(), ""
                for *_, ids in node_blocks:
                    digest.update(f"{separator}{ids}".encode())
                    separator = ","
                yield *node_key, digest.hexdigest()

        def hash_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = iter_digests(batches)
            while chunk := list(islice(rows, _DIGESTS_PER_BATCH)):
                yield pa.record_batch(
                    list(map(list, zip(*chunk))), [*NODE_KEY_COLUMNS, "ends_sha256"]
                )

        return (
            self.ends.groupBy(
                *NODE_KEY_COLUMNS, shiftright("member", _ID_BLOCK_BITS).alias("block")
            )
            .agg(
                expr(
                    "array_join(cast(sort_array(collect_list(member)) AS array<string>), ',') AS ids"
                )
            )
            .repartition(*NODE_KEY_COLUMNS)
            .sortWithinPartitions(*NODE_KEY_COLUMNS, "block")
            .mapInArrow(hash_partition, "conv_id long, depth long, ends_sha256 string")
        )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    branch_turns: int = BRANCH_TURNS,
) -> PrefixTrie:
    """Build the trie of ``turns`` (conv_id, turn, role, text). ``conversations`` may add IDs that have no turns.

    Turns are ordered by ``turn``, nulls first, with ties broken by fingerprint. Duplicate rows count as separate turns,
    and rows with a null conv_id are dropped. Two turns are equal if role and text match, treating null as empty. Texts
    and conversations may be of any length, and other columns are ignored. The root has depth 0 and no parent, and is
    omitted if there are no conversations. ``branch_turns`` limits the turns per group and does not affect the result.
    """
    prefixes = materialize(_fingerprint_prefixes(turns))
    assignments = materialize(_assign_branches(prefixes, branch_turns))
    assigned_turns = materialize(skew_join(prefixes, assignments, ["conv_id"]))
    in_branch = expr("(depth >= branch_depth) IS TRUE")
    branches = materialize(_build_branch_nodes(assigned_turns.where(in_branch)))
    branch_roots = branches.where("parent_conv_id IS NULL").drop(
        "parent_conv_id", "ending"
    )

    conv_ids = prefixes.where("depth = 1").select("conv_id")
    if conversations is not None:
        conv_ids = conv_ids.union(
            conversations.select(col("conv_id").cast("long")).dropna()
        ).distinct()
    root_members = conv_ids.selectExpr(
        "conv_id",
        "0L AS depth",
        "struct(0L AS high, 0L AS low) AS prefix",
        "0L AS words",
    )
    members = materialize(
        assigned_turns.where(~in_branch)
        .select(prefixes.columns)
        .unionByName(root_members, allowMissingColumns=True)
    )
    trunk = materialize(_build_trunk_nodes(members, branch_roots))

    parents = trunk.selectExpr("prefix AS parent", "conv_id AS parent_conv_id")
    upper_nodes = skew_join(
        trunk.select(branch_roots.columns).union(branch_roots), parents, ["parent"]
    )
    nodes = upper_nodes.select(_NODE_COLUMNS).union(
        branches.where("parent_conv_id IS NOT NULL").select(_NODE_COLUMNS)
    )
    last_prefixes = members.groupBy("conv_id").agg(
        max_by("prefix", "depth").alias("prefix")
    )
    last_prefixes = last_prefixes.join(
        assignments, "conv_id", "left_anti"
    ).withColumnRenamed("conv_id", "member")
    trunk_ends = skew_join(last_prefixes, trunk, ["prefix"], "inner").select(
        "member", *NODE_KEY_COLUMNS
    )
    return PrefixTrie(
        nodes, trunk_ends.union(branches.select(explode("ending"), *NODE_KEY_COLUMNS))
    )


def _role_and_text() -> list[Column]:
    return [
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    ]


def _content_fingerprint() -> Column:
    return struct(
        *[xxhash64(lit(half), *_role_and_text()).alias(half) for half in _HASH_HALVES]
    )


def _fingerprint_prefixes(turns: DataFrame) -> DataFrame:
    """Compute each turn's depth, word count, and fingerprints of its content, ``prefix`` and ``parent`` prefix.

    A prefix fingerprint is the XOR of its turns' hashes, each salted with its depth, so it is a running aggregate.
    """
    word_count = regexp_count(_role_and_text()[1], lit(f"[^{WHITE_SPACE}]+")).cast(
        "long"
    )
    projected = turns.select(
        col("conv_id").cast("long"),
        "turn",
        _content_fingerprint().alias("content"),
        word_count.alias("words"),
    )
    numbered = add_row_number(
        materialize(projected.where("conv_id IS NOT NULL")),
        ["conv_id"],
        ["turn", "content"],
        "depth",
    )
    turn_hash = {half: xxhash64("depth", col("content")[half]) for half in _HASH_HALVES}
    return add_running_aggregates(
        numbered,
        ["conv_id"],
        ["depth"],
        {half: (bit_xor, turn_hash[half]) for half in _HASH_HALVES},
    ).select(
        *NODE_KEY_COLUMNS,
        struct(*_HASH_HALVES).alias("prefix"),
        struct(
            *[
                col(half).bitwiseXOR(turn_hash[half]).alias(half)
                for half in _HASH_HALVES
            ]
        ).alias("parent"),
        "content",
        "words",
    )


def _assign_branches(prefixes: DataFrame, branch_turns: int) -> DataFrame:
    """Assign each conversation a ``branch``: its shortest prefix whose subtree has at most ``branch_turns`` turns.

    A conversation with no such prefix lies entirely in the trunk and is omitted.
    """

    def find_oversized_prefixes(df: DataFrame) -> DataFrame:
        turn_counts = df.groupBy("prefix").agg(expr("sum(length - depth + 1) AS turns"))
        return turn_counts.where(col("turns") > branch_turns)

    def get_shortest_prefixes(df: DataFrame) -> DataFrame:
        min_depth_aggs = [
            F.min("depth").alias("depth"),
            min_by("prefix", "depth").alias("prefix"),
        ]
        return df.groupBy("conv_id").agg(*min_depth_aggs, count("*").alias("length"))

    assignments = first_turns = materialize(get_shortest_prefixes(prefixes))
    if not (oversized := materialize(find_oversized_prefixes(first_turns))).isEmpty():
        to_split = semi_join(first_turns, oversized, ["prefix"]).select(
            "conv_id", "length"
        )
        to_split = materialize(
            skew_join(
                prefixes.select(*NODE_KEY_COLUMNS, "prefix"),
                to_split,
                ["conv_id"],
                "inner",
            )
        )
        reassigned = get_shortest_prefixes(
            anti_join(to_split, find_oversized_prefixes(to_split), ["prefix"])
        )
        assignments = anti_join(first_turns, oversized, ["prefix"]).unionByName(
            reassigned
        )
    return assignments.selectExpr(
        "conv_id", "depth AS branch_depth", "prefix AS branch"
    )


def _build_branch_nodes(prefixes: DataFrame) -> DataFrame:
    """Build all branch nodes, with the conversations ``ending`` at each. Branch roots have a null parent_conv_id."""

    def build_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = pa.RecordBatch.from_struct_array(flatten_lists(batch["turns"])[0])
            conv_ids = turns["conv_id"].to_numpy()
            offsets = np.append(np.flatnonzero(mark_group_starts(conv_ids)), len(turns))
            prefix_buffer = pa.py_buffer(np.column_stack(turns["prefix"].flatten()))
            trie = ZFastTrie(
                pa.Array.from_buffers(pa.binary(16), len(turns), [None, prefix_buffer]),
                offsets,
            )
            nodes, end_nodes = trie.expanded(turns["words"].to_numpy())
            conv_ids = conv_ids[offsets[:-1]]
            ending_offsets = lengths_to_offsets(
                np.bincount(end_nodes, minlength=len(nodes.place))
            )
            yield pa.record_batch(
                {
                    name: turns[name].take(nodes.place)
                    for name in (*NODE_KEY_COLUMNS, "parent", "content")
                }
                | {
                    "parent_conv_id": pa.array(
                        conv_ids[nodes.parent], mask=nodes.parent < 0
                    ),
                    "n_convs": nodes.members,
                    "n_children": nodes.children,
                    "n_leaves": nodes.leaves,
                    "saved_tokens": nodes.saved,
                    "ending": list_array(
                        conv_ids[np.argsort(end_nodes, kind="stable")], ending_offsets
                    ),
                }
            )

    fingerprint_type = "struct<high: long, low: long>"
    schema = f"""conv_id long, depth long, parent {fingerprint_type}, content {fingerprint_type}, parent_conv_id long,
        n_convs long, n_children long, n_leaves long, saved_tokens long, ending array<long>"""
    sorted_turns = sort_array(
        collect_list(struct(*NODE_KEY_COLUMNS, "prefix", "parent", "content", "words"))
    )
    return (
        prefixes.groupBy("branch")
        .agg(sorted_turns.alias("turns"))
        .select("turns")
        .mapInArrow(build_tries, schema)
    )


def _build_trunk_nodes(members: DataFrame, branch_roots: DataFrame) -> DataFrame:
    """Build the nodes above the branches from ``members`` (one row per node and member) and ``branch_roots``.

    The contribution of each node or branch to its ancestors' totals is attributed to its smallest member. A subtree's
    total is then the sum of its members' contributions at its depth or deeper.
    """
    nodes = members.groupBy("prefix", "depth", "parent", "content", "words")
    nodes = nodes.agg(F.min("conv_id").alias("conv_id"), count("*").alias("n_convs"))
    child_counts = (
        nodes.select("parent")
        .union(branch_roots.select("parent"))
        .groupBy(col("parent").alias("prefix"))
        .count()
    )
    nodes = materialize(
        nodes.join(child_counts, "prefix", "left").selectExpr(
            *nodes.columns, "nvl(count, 0) AS n_children"
        )
    )

    sum_columns = ["n_leaves", "saved_tokens"]
    contributions = nodes.selectExpr(
        *NODE_KEY_COLUMNS,
        "bigint(n_children = 0) AS n_leaves",
        "(n_convs - 1) * words AS saved_tokens",
    )
    path_rows = members.select(*NODE_KEY_COLUMNS, "prefix").unionByName(
        contributions.union(branch_roots.select(*NODE_KEY_COLUMNS, *sum_columns)), True
    )
    running_sums = add_running_aggregates(
        path_rows,
        ["conv_id"],
        [desc("depth"), "prefix"],
        {name: (F.sum, col(name)) for name in sum_columns},
    )
    totals = (
        running_sums.where("prefix IS NOT NULL")
        .groupBy("prefix")
        .agg(*[F.sum(name).alias(name) for name in sum_columns])
    )
    return nodes.join(totals, "prefix")
