"""Prefix trie tests. All chat turns are synthetic."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterbook.llm.arrays import lengths_to_offsets
from meterbook.llm.prefix_trie import (
    NODE_KEY_COLUMNS,
    _fingerprint_prefixes,
    _assign_branches,
    build_prefix_trie,
)
from meterbook.llm.queries import prefix_trie_digests
from meterbook.llm.z_fast_trie import ZFastTrie, two_fattest
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_sorted_rows

TURN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def reference_trie_nodes(
    conversations: dict[int, list[tuple[str, str]]],
) -> list[tuple]:
    """Return the nodes of an uncompressed trie built by inserting each conversation one turn at a time."""
    node_ids, node_info = {}, {0: (None, 0, 0)}
    conv_ids = defaultdict(list)
    terminal_conv_ids = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        conv_ids[node := 0].append(conv_id)
        for depth, (role, text) in enumerate(turns, 1):
            parent = node
            node = node_ids.setdefault((node, role, text), len(node_ids) + 1)
            node_info[node] = (
                parent,
                depth,
                len(re.findall(r"[^\x20\x09-\x0D]+", text)),
            )
            conv_ids[node].append(conv_id)
        terminal_conv_ids[node].append(str(conv_id))
    child_counts = Counter()
    leaf_counts = Counter()
    saved_words = Counter()
    rows = []
    for node in sorted(conv_ids, reverse=True):
        (parent, depth, word_count), conv_count = node_info[node], len(conv_ids[node])
        leaf_counts[node] += not child_counts[node]
        saved_words[node] += (conv_count - 1) * word_count
        digest = hashlib.sha256(",".join(terminal_conv_ids[node]).encode()).hexdigest()
        parent_conv_id = conv_ids[parent][0] if node else None
        rows.append(
            (
                conv_ids[node][0],
                depth,
                parent_conv_id,
                conv_count,
                child_counts[node],
                leaf_counts[node],
                saved_words[node],
                digest,
            )
        )
        child_counts[parent] += 1
        leaf_counts[parent] += leaf_counts[node]
        saved_words[parent] += saved_words[node]
    return sorted(rows, key=lambda row: row[:2])


def make_turns_df(spark, rows: list[tuple]):
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(TURN_SCHEMA.names, row)) for row in rows], TURN_SCHEMA
        )
    )


def conversations_to_df(spark, conversations: dict[int, list]):
    rows = [
        (conv_id, 10 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    return make_turns_df(spark, rows).repartition(3)


def random_conversations(count: int, max_turns: int) -> dict[int, list]:
    rng = random.Random(count)
    sample_turns = [
        ("user", "hi there"),
        ("assistant", "hi there"),
        ("user", "one two three"),
    ]
    conv_ids = rng.sample(range(-9000, 9000), count)
    return {
        conv_id: rng.choices(sample_turns, (6, 1, 1), k=rng.randint(0, max_turns))
        for conv_id in conv_ids
    }


def actual_trie_nodes(
    spark, conversations: dict[int, list], branch_turns: int
) -> list[tuple]:
    conv_ids_df = make_turns_df(spark, [(conv_id,) for conv_id in conversations])
    trie = build_prefix_trie(
        conversations_to_df(spark, conversations), conv_ids_df, branch_turns
    )
    assert collect_sorted_rows(trie.ends, "member", "depth") == sorted(
        (conv_id, len(turns)) for conv_id, turns in conversations.items()
    )
    nodes_df = trie.nodes.drop("content").join(
        trie.end_digests(), NODE_KEY_COLUMNS, "left"
    )
    return collect_sorted_rows(nodes_df.fillna(hashlib.sha256().hexdigest()))


def test_two_fattest_returns_number_with_most_trailing_zeros():
    low, high = np.triu_indices(70, 1)
    expected = [
        max(range(a + 1, b + 1), key=lambda number: number & -number)
        for a, b in zip(low, high)
    ]
    assert two_fattest(low, high).tolist() == expected


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(["a", "b", "aaaaaaa"]), min_size=1, max_size=7),
        min_size=1,
        max_size=12,
    )
)
def test_z_fast_trie_is_compact_and_expands_to_reference_trie(parts):
    texts = list(map("".join, parts))
    prefixes = [
        (row, text[:depth])
        for row, text in enumerate(texts)
        for depth in range(1, len(text) + 1)
    ]
    trie = ZFastTrie(
        pa.array([prefix for _, prefix in prefixes]),
        lengths_to_offsets(list(map(len, texts))),
    )
    nodes, terminal_nodes = trie.expanded(np.ones(len(prefixes), np.int64))
    actual = [
        (prefixes[idx][0], len(prefixes[idx][1]), max(parent, 0), *rest)
        for idx, parent, *rest in zip(*nodes)
    ]
    expected = reference_trie_nodes(
        {row: [("", letter) for letter in text] for row, text in enumerate(texts)}
    )
    assert sorted(actual) == [node[:-1] for node in expected[1:]]
    assert [prefixes[idx][1] for idx in nodes.place[terminal_nodes]] == texts
    assert len(trie.holder) - 1 == len(
        {*terminal_nodes, *np.flatnonzero(nodes.children > 1)}
    )


@pytest.mark.parametrize("branch_turns", [0, 12, 150, 10_000])
def test_nodes_match_reference_trie_for_any_branch_size(spark, branch_turns):
    conversations = random_conversations(300, 12)
    assert actual_trie_nodes(
        spark, conversations, branch_turns
    ) == reference_trie_nodes(conversations)


def test_splits_skew_from_shared_prompt_duplicates_and_long_conversation(
    spark, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k",
        }
    )
    prompt = [("system", "be brief")]
    conversations = {
        n: [*prompt, ("user", f"question {n % 90}"), ("assistant", f"answer {n}")]
        for n in range(300)
    }
    conversations |= {n: [*prompt, ("user", "hello")] for n in range(1000, 13_000, 30)}
    conversations[-1] = [*prompt, *[("user", "hello")] * 1500]
    assert actual_trie_nodes(spark, conversations, 40) == reference_trie_nodes(
        conversations
    )
    prefixes_df = _fingerprint_prefixes(conversations_to_df(spark, conversations))
    branch_sizes_df = (
        prefixes_df.join(_assign_branches(prefixes_df, 40), "conv_id")
        .where("depth >= branch_depth")
        .groupBy("branch")
        .count()
    )
    assert collect_sorted_rows(branch_sizes_df, "max(count)", "count(*)") == [(40, 91)]


def test_handles_nulls_ties_duplicate_rows_long_texts_and_conflicting_columns(spark):
    long_text = "word " * 200_000
    rows = [
        (1, None, None, "a"),
        (1, 0, "user", None),
        (2, 5, "", "a"),
        (2, 6, "user", ""),
        (None, 0, "user", "lost"),
    ]
    rows += [
        (3, 1, "user", long_text),
        (3, 1, "user", long_text),
        (4, 1, "user", long_text),
        (4, 2, "user", f"{long_text}!"),
    ]
    rows += [(5, 0, "ab", "c"), (6, 0, "a", "bc")]
    conversations = dict.fromkeys((1, 2), [("", "a"), ("user", "")]) | {
        5: [("ab", "c")],
        6: [("a", "bc")],
    }
    conversations |= {
        3: [("user", long_text)] * 2,
        4: [("user", long_text), ("user", f"{long_text}!")],
    }
    turns_df = with_conflicting_columns(make_turns_df(spark, rows)).selectExpr(
        "*", "1 AS depth", "2 AS prefix", "3 AS content"
    )
    assert collect_sorted_rows(prefix_trie_digests(turns_df)) == reference_trie_nodes(
        conversations
    )


def test_tied_turns_sort_deterministically_and_text_joins_once_per_node(spark):
    turns_df = make_turns_df(
        spark,
        [
            (1, 0, "user", "x"),
            (1, 0, "user", "y"),
            (2, 7, "user", "y"),
            (2, 7, "user", "x"),
        ],
    )
    actual = collect_sorted_rows(
        build_prefix_trie(turns_df).with_turns(turns_df), "text", "conv_id", "n_convs"
    )
    assert actual == [(None, 1, 2), ("x", 1, 2), ("y", 1, 2)]


def test_empty_input_has_no_nodes_and_empty_conversations_end_at_root(spark):
    assert prefix_trie_digests(make_turns_df(spark, [])).isEmpty()
    assert actual_trie_nodes(spark, {7: [], 10: []}, 10) == reference_trie_nodes(
        {7: [], 10: []}
    )
