import json

from meterbook.operators import servers
from meterbook.plans import configuration as jobs
from meterbook.plans.outputs import PRODUCTS
from tests.books import SINGLE
from tests.support import parse_test_time, collect_sorted_rows


def test_product_edit_overwrites_one_entry_and_is_idempotent(books, store):
    other_entry = {"Roles": ["4"], "Unknown": "kept é"}
    books.product(
        SINGLE,
        settings_json=json.dumps(
            {"2": other_entry, "1": {"Locale": "en", "TimeZone": "UTC"}}
        ),
    )
    new_entry = {"Locale": "qa", "DueDays": "5"}
    books.event("product_edit", product_id=SINGLE, settings_json=json.dumps(new_entry))
    # Synthetic form payload, deliberately truncated.
    books.event("product_edit", product_id=SINGLE, settings_json='{"Locale":')
    books.event("product_edit", product_id=SINGLE)
    books.event("product_edit", product_id=99, settings_json="{}")
    tables = books.tables()

    jobs.apply_product_edits(tables, store)
    merged_df = store.read(PRODUCTS)
    ((settings, *days),) = collect_sorted_rows(
        merged_df.where(f"product_id = {SINGLE}"),
        "settings_json",
        "due_days",
        "suspend_days",
    )
    assert json.loads(settings) == {"1": new_entry, "2": other_entry} and days == [
        "5",
        None,
    ]

    jobs.apply_product_edits(tables.updated_from(store), store)
    assert collect_sorted_rows(store.read(PRODUCTS)) == collect_sorted_rows(merged_df)
    reasons = collect_sorted_rows(store.read(jobs.SKIPPED_EDITS), "reason")
    assert reasons == [("bad_settings",), ("form_skipped",), ("unknown_product",)]


def test_merge_tolerates_duplicate_server_key(books, store):
    books.product(
        SINGLE, settings_json='{"2": {"Locale": "old"}, "2": {"Locale": "new"}}'
    )
    books.event("product_edit", product_id=SINGLE, settings_json="{}")
    entries_df = jobs.apply_product_edits(books.tables(), store)
    assert collect_sorted_rows(entries_df, "server_key", "edited", "locale") == [
        ("1", True, None),
        ("2", False, "new"),
    ]


def test_organization_name_field_is_added_only_once(books, store):
    tables = books.tables()
    assert collect_sorted_rows(
        jobs.complete_order_forms(tables, store), "field_name", "added"
    ) == [("Organization Name", True)]
    rerun_df = jobs.complete_order_forms(tables.updated_from(store), store)
    assert collect_sorted_rows(rerun_df, "field_name", "required", "added") == [
        ("Organization Name", True, False)
    ]


def test_stale_catalog_is_unchanged_until_reset(books, store):
    stale_catalog = '{"plan": {"1": "old"}}'
    books.put("servers", server_id=1, cached_catalog=stale_catalog)
    books.listed("plan", 2)
    books.listed("locale", 1, label="German", locale_code="de")
    books.listed("locale", 2, label="French", locale_code="")
    books.listed("locale", 3, label="", locale_code="es")
    jobs.refresh_catalogs(books.tables(), store)
    assert collect_sorted_rows(store.read(jobs.CATALOG_SNAPSHOTS), "catalog") == [
        (stale_catalog,)
    ]

    books.event("catalog_reset")
    jobs.refresh_catalogs(books.tables(), store)
    ((catalog,),) = collect_sorted_rows(store.read(jobs.CATALOG_SNAPSHOTS), "catalog")
    choices_by_kind = {
        kind: choices for kind, choices in json.loads(catalog).items() if choices
    }
    assert choices_by_kind == {
        "plan": {"2": "plan 2"},
        "locale": {"de": "German", "French": "French", "en": "en"},
    }


def test_built_catalog_is_reused_and_each_reset_is_applied_once(books, store):
    def refresh_and_collect_plans(day: str):
        jobs.refresh_catalogs(books.tables(), store, parse_test_time(day))
        return collect_sorted_rows(
            jobs.read_catalogs(store).where("kind = 'plan'"), "entry_key", "built_at"
        )

    books.listed("plan", 1)
    books.event("catalog_reset", event_time="2024-01-10")
    books.event("catalog_reset", event_time="2024-01-30")
    assert refresh_and_collect_plans("01-10") == [("1", parse_test_time("01-10"))]
    books.listed("plan", 2)
    assert refresh_and_collect_plans("01-20") == [("1", parse_test_time("01-10"))]
    for day in ("01-30", "01-31"):
        assert refresh_and_collect_plans(day) == [
            ("1", parse_test_time("01-30")),
            ("2", parse_test_time("01-30")),
        ]


def test_each_server_has_one_snapshot_that_round_trips(awkward):
    entries_df = servers.build_catalog_entries(awkward.servers, awkward.cloud_objects)
    snapshots_df = servers.build_catalog_snapshots(entries_df)
    assert collect_sorted_rows(snapshots_df, "server_id") == collect_sorted_rows(
        awkward.servers, "server_id"
    )
    assert collect_sorted_rows(
        servers.explode_catalog_entries(snapshots_df)
    ) == collect_sorted_rows(entries_df)
