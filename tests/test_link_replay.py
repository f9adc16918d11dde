from unittest import mock

import pytest

from meterbook import Tables
from meterbook.operators import link_replay
from meterbook.operators.link_replay import replay_links
from tests.support import data_folder, collect_sorted_rows

PARAMETRIZE_REPLAY_MODES = pytest.mark.parametrize(
    "max_steps", [10_000, 0], ids=["stepwise", "by correction"]
)


def replay_sequentially(tables):
    """Return the expected link table by applying events one at a time, as a reference implementation."""
    links = {
        row.link_id: row.asDict() | {"applied": 0, "rejected": 0}
        for row in tables.account_links.collect()
    }
    key_cols = ("server_id", "cloud_user_id")
    for event in sorted(
        set(tables.module_events.collect()),
        key=lambda row: (row.event_time, row.event_id),
    ):
        if event.kind == "service_deleted":
            deleted_key = (event.client_id, event.service_id)
            links = {
                link_id: link
                for link_id, link in links.items()
                if (link["client_id"], link["service_id"]) != deleted_key
            }
        elif event.kind == "relink" and event.link_id in links:
            link = links[event.link_id]
            target_key = {
                name: link[name] if event[name] is None else event[name]
                for name in key_cols
            }
            if any(
                other is not link and target_key.items() <= other.items()
                for other in links.values()
            ):
                link["rejected"] += 1
            else:
                link.update(target_key, applied=link["applied"] + 1)
    return sorted(
        tuple(link[name] for name in ("link_id", *key_cols, "applied", "rejected"))
        for link in links.values()
    )


def collect_replayed_links(tables, max_steps):
    return collect_sorted_rows(
        replay_links(tables.account_links, tables.module_events, max_steps)
    )


@PARAMETRIZE_REPLAY_MODES
def test_relink_outcome_depends_on_earlier_events(books, max_steps):
    for account_id in (1, 2, 3, 4):
        books.account(account_id)
    for link_id, cloud_user_id in ((2, 1), (3, 2), (4, 4)):
        books.event("relink", link_id=link_id, cloud_user_id=cloud_user_id)
    books.event("service_deleted", service_id=1)
    books.event("relink", link_id=1, cloud_user_id=9)
    books.event("relink", link_id=2, cloud_user_id=1)
    books.event("relink", link_id=3, cloud_user_id=2)
    books.event("relink", link_id=4, server_id=2)
    books.event("relink", link_id=4, server_id=None, cloud_user_id=2)
    books.event("relink", link_id=4, server_id=1)
    assert collect_replayed_links(books.tables(), max_steps) == [
        (2, 1, 1, 1, 1),
        (3, 1, 2, 1, 1),
        (4, 2, 2, 3, 1),
    ]


@PARAMETRIZE_REPLAY_MODES
def test_replay_with_many_conflicts_matches_sequential_replay(awkward, max_steps):
    assert collect_replayed_links(awkward, max_steps) == replay_sequentially(awkward)


def test_replay_handles_mix_of_small_and_large_connected_components(spark):
    tables = Tables(spark, data_folder("sf0.01"))
    assert collect_replayed_links(tables, max_steps=3) == replay_sequentially(tables)


def test_long_conflict_chain_takes_one_pass_per_task_not_per_link(books, settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    for account_id in range(201):
        books.account(account_id)
        books.event("relink", link_id=account_id + 1, cloud_user_id=account_id)
    tables = books.tables()
    with mock.patch.object(
        link_replay, "_corrected", wraps=link_replay._corrected
    ) as correction_spy:
        assert collect_replayed_links(tables, max_steps=0) == replay_sequentially(
            tables
        )
    assert correction_spy.call_count <= 4
