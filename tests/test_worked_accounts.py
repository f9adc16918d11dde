"""Tests for the account, server and cloud inventory queries, with hand-computed expected results."""

import json

from meterbook.queries import configuration, invoicing, lifecycle
from tests.books import MULTI
from tests.support import parse_test_time


def test_account_pools_use_latest_listed_organization_on_same_server(books):
    for account_id in (1, 2, 3):
        books.account(account_id, product_id=MULTI)
    books.account(4)
    books.account(5, product_id=MULTI, status="Pending")
    books.organization(9, users=[1, 4, 5], pools=[90])
    books.listed("organization", 4, 9)
    books.listed("vdc", 40, 4)
    books.listed("vdc", 41, 4, server_id=2)
    books.listed("user", 2, 0)
    assert books.ask(invoicing.account_pools) == [
        (1, 40, 1, 9, 4, "vdc 40"),
        (2, None, 1, None, None, None),
        (3, None, 1, None, None, None),
    ]


def test_server_disabled_and_secure_flags_require_exact_match(books):
    books.put(
        "servers",
        server_id=1,
        server_groups=[7, None, 7, 8],
        secure="on",
        ip_address="",
        hostname="a.example",
    )
    cloud_fields = {"server_type": "cloud", "server_groups": [7]}
    books.put(
        "servers",
        server_id=2,
        disabled="ON",
        secure="true",
        ip_address="192.0.2.1",
        hostname="b",
        **cloud_fields,
    )
    books.put("servers", server_id=3, disabled="1", **cloud_fields)
    books.put("servers", server_id=4, hostname="", **cloud_fields)
    books.put("servers", server_id=5, server_type="mail", server_groups=[7])
    assert books.ask(configuration.eligible_servers) == [
        (7, 1, "https://a.example", True),
        (7, 2, "http://192.0.2.1", True),
        (7, 4, None, False),
        (8, 1, "https://a.example", True),
    ]


def test_teardown_errors_are_ordered_by_stage_with_nulls_last(books):
    for stage, error_text in (
        (None, "last"),
        (4, "busy"),
        (1, ""),
        (2, "busy"),
        (2, " locked"),
    ):
        books.event("delete_result", service_id=1, stage=stage, error_text=error_text)
    books.again("module_events")
    books.event("delete_result", service_id=2, stage=1)
    books.event("delete_result", error_text="nobody's")
    assert books.ask(lifecycle.teardown_errors) == [
        (1, 5, 4, 2, "busy;  locked; busy; last; "),
        (2, 1, 0, None, ""),
    ]


def test_status_history_collapses_consecutive_duplicates_and_keeps_zero_length_periods(
    books,
):
    for event_type, day in (
        ("unsuspend", 5),
        ("suspend", 3),
        ("suspend", 1),
        ("terminate", 5),
    ):
        books.event(event_type, service_id=9, event_time=f"2024-01-0{day}")
    jan_1 = parse_test_time("01-01")
    jan_5 = parse_test_time("01-05")
    assert books.ask(lifecycle.service_status_history) == [
        (9, 1, "Suspended", jan_1, jan_5),
        (9, 2, "Active", jan_5, jan_5),
        (9, 3, "Terminated", jan_5, None),
    ]
