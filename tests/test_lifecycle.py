import json

import pytest

from meterbook.operators.notices import Template
from meterbook.plans import lifecycle as jobs
from meterbook.plans.outputs import ACCOUNT_LINKS, SERVICES
from tests.books import MULTI, SINGLE
from tests.support import collect_sorted_rows


def links(store):
    return collect_sorted_rows(
        store.read(ACCOUNT_LINKS),
        "link_id",
        "service_id",
        "cloud_user_id",
        "billing_type",
    )


def test_provisioning_creates_links_and_logins_idempotently(books, store):
    books.product(
        SINGLE,
        settings_json=json.dumps({"1": {"OrganizationType": "1", "BillingType": "2"}}),
    )
    books.account(40)
    for service_id, cloud_user_id in {1: 7, 2: 7, 3: None, 4: 40}.items():
        books.service(service_id, status="Pending")
        books.event("create", service_id=service_id, cloud_user_id=cloud_user_id)
    tables = books.tables()

    jobs.provision_accounts(tables, store)
    jobs.provision_accounts(tables, store)
    jobs.provision_accounts(tables.updated_from(store), store)
    assert links(store) == [(40, 40, 40, "postpaid"), (41, 1, 7, "prepaid")]
    with_username_df = store.read(SERVICES).where("username IS NOT NULL")
    assert collect_sorted_rows(with_username_df, "service_id", "username") == [
        (1, "c1@mail.example")
    ]
    assert collect_sorted_rows(
        store.read(jobs.PROVISIONED_USERS), "service_id", "login"
    ) == [(1, "c1@mail.example")]
    failures = dict(
        collect_sorted_rows(store.read(jobs.FAILED_ORDERS), "service_id", "reason")
    )
    assert failures == {2: "user_taken", 3: "refused", 4: "user_taken"}


def test_multi_order_creates_one_group_even_if_user_is_rejected(books, store):
    server_settings = {
        "HyperVisor": "3",
        "BillingPlanDefault": "8",
        "GroupBillingPlans": ["9", "2"],
    }
    books.product(
        MULTI,
        settings_json=json.dumps(
            {"1": server_settings, "2": {"GroupBillingPlans": []}}
        ),
    )
    books.put("servers", server_id=2, api_version=5.99)
    books.client(1, first_name=" Åsa", last_name="Q")
    for service_id, cloud_user_id in {1: 7, 2: None}.items():
        books.service(
            service_id,
            status="Pending",
            product_id=MULTI,
            server_id=service_id,
            field_values=[" Acme"],
        )
        books.event("create", service_id=service_id, cloud_user_id=cloud_user_id)
    tables = books.tables()

    jobs.provision_accounts(tables, store)
    jobs.provision_accounts(tables.updated_from(store), store)
    assert collect_sorted_rows(store.read(jobs.NEW_GROUPS)) == [
        (1, 1, "organization", " Acme", "3", "8", "9,2", " Åsa", "Q", False),
        (2, 2, "user_group", " Acme", None, None, "", " Åsa", "Q", True),
    ]
    assert collect_sorted_rows(
        store.read(jobs.PROVISIONED_USERS), "first_name", "last_name"
    ) == [(" Åsa", "Q")]


def test_link_users_deduplicates_links_and_sets_username_to_latest_login(books, store):
    books.service(1)
    for cloud_user_id in (8, 7):
        books.listed("user", cloud_user_id)
    for cloud_user_id in (8, 7, 8, 9):
        books.event("link", service_id=1, cloud_user_id=cloud_user_id)
    tables = books.tables()

    jobs.link_users(tables, store)
    jobs.link_users(tables.updated_from(store), store)
    assert links(store) == [(1, 1, 8, "postpaid"), (2, 1, 7, "postpaid")]
    assert collect_sorted_rows(store.read(SERVICES), "username") == [("user 7",)]
    assert collect_sorted_rows(store.read(jobs.REJECTED_LINKS), "reason") == [
        ("duplicate",),
        ("unknown_user",),
    ]


def test_relink_keeps_one_link_per_user_and_records_rejections(awkward, store):
    outcomes_df = jobs.relink_users(awkward, store)
    user_keys = collect_sorted_rows(
        store.read(ACCOUNT_LINKS), "server_id", "cloud_user_id"
    )
    assert len(user_keys) == len(set(user_keys)) == awkward.account_links.count()
    assert store.read(ACCOUNT_LINKS).dtypes == awkward.account_links.dtypes
    rejected_rows = collect_sorted_rows(store.read(jobs.REJECTED_RELINKS), "link_id")
    assert rejected_rows and rejected_rows == collect_sorted_rows(
        outcomes_df.where("outcome = 'rejected'"), "link_id"
    )


def test_unlink_and_merge_service_actions_are_idempotent(awkward, store):
    remaining_links = collect_sorted_rows(jobs.unlink_services(awkward, store))
    jobs.merge_service_actions(awkward, store)
    updated_tables = awkward.updated_from(store)
    assert (
        collect_sorted_rows(jobs.unlink_services(updated_tables, store))
        == remaining_links
    )
    assert jobs.merge_service_actions(updated_tables, store).where("changed").isEmpty()


def test_suspension_requests_are_split_by_outcome_and_latest_accepted_sets_status(
    books, store
):
    books.account(1)
    books.event("suspend", service_id=1, event_time="2024-01-03")
    books.event("unsuspend", service_id=1, event_time="2024-01-02")
    other_server_event_id = books.event(
        "unsuspend", service_id=1, server_id=2, event_time="2024-01-04"
    )
    tables = books.tables()

    for _ in range(2):
        jobs.resolve_suspensions(tables, store)
    accepted_df = store.read(jobs.ACCEPTED_ACTIONS)
    assert accepted_df.count() == 2 and all(
        "/server_id=1/" in path for path in accepted_df.inputFiles()
    )
    assert collect_sorted_rows(store.read(jobs.UNRESOLVED_ACTIONS), "event_id") == [
        (other_server_event_id,)
    ]
    assert collect_sorted_rows(store.read(SERVICES), "status") == [("Suspended",)]


def test_staged_teardown_requires_unambiguous_organization_match(books, store):
    for account_id, name in {1: " Acme ", 2: "acme", 3: "", 4: "Acme"}.items():
        books.account(account_id, product_id=MULTI, field_values=[name])
        books.organization(
            account_id, users=[account_id], pools=[account_id], label="Acme"
        )
        books.event("terminate", service_id=account_id)
    books.listed("organization", 9, parent_id=4)
    for kind in ("network", "catalog", "media", "vm"):
        books.listed(kind, 1, parent_id=1)

    deletions_df = jobs.plan_teardowns(books.tables(), store)
    kinds = [
        "network",
        "media",
        "catalog",
        "user",
        "vdc",
        "link",
        "organization",
        "user_group",
    ]
    assert collect_sorted_rows(deletions_df, "service_id", "stage", "kind") == [
        (1, *step) for step in enumerate(kinds, 1)
    ]
    assert all("/server_id=1/stage=" in path for path in deletions_df.inputFiles())
    rejection_reasons = dict(
        collect_sorted_rows(store.read(jobs.REFUSED_TEARDOWNS), "service_id", "reason")
    )
    assert rejection_reasons == {
        2: "name_mismatch",
        3: "name_empty",
        4: "organization_ambiguous",
    }


def test_notices_substitute_values_literally_and_are_queued_once(books, store):
    books.client(1, first_name=" {login} $1", last_name=None)
    books.account(1)
    books.event("suspend", service_id=1)
    books.event("terminate", service_id=1)
    tables = books.tables()
    templates = {"suspend": Template("Service {service_id}", "Hei {name} <{login}>")}

    queued_df = jobs.queue_notices(tables, store, templates)
    assert collect_sorted_rows(queued_df, "subject", "body") == [
        ("Service 1", "Hei {login} $1 <c1@mail.example>")
    ]
    assert jobs.queue_notices(tables, store, templates).isEmpty()
    with pytest.raises(ValueError, match="password"):
        jobs.queue_notices(tables, store, {"create": Template("Welcome", "{password}")})
