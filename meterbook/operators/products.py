"""Parse and update product billing terms, per-server settings and order form fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    exists,
    explode,
    isnotnull,
    isnull,
    lit,
    map_concat,
    map_contains_key,
    map_entries,
    map_filter,
    map_from_entries,
    map_keys,
    max_by,
    nullifzero,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    to_variant_object,
    transform_values,
    try_parse_json,
    when,
    zeroifnull,
)

from meterbook.functions.documents import (
    JSON_OBJECT_TYPE,
    try_cast_variant,
    get_json_field,
    parse_json_strict,
    build_deduplicated_map,
)
from meterbook.functions.text import (
    as_column,
    day_count,
    first_matching_case,
    is_flag_set,
    is_true,
)
from meterbook.operators.events import EVENT_ORDER, deduplicate_events
from meterbook.operators.keyed import last_per_key
from meterbook.sources.schemas import CLOUD

# Schema of one server's entry in a product's settings JSON.
SERVER_ENTRY_SCHEMA = """struct<
    HyperVisor: string, TimeZone: string, Locale: string, Roles: array<string>,
    BillingPlanDefault: string, GroupBillingPlans: array<string>, UserGroups: string,
    OrganizationType: string, BillingType: string, DueDays: string, SuspendDays: string, TerminateDays: string
>"""

# Maps product columns to the keys they mirror in the most recently saved entry.
MIRRORED_OPTIONS = {
    "billing_code": "BillingType",
    "org_type": "OrganizationType",
    "due_days": "DueDays",
    "suspend_days": "SuspendDays",
    "terminate_days": "TerminateDays",
}

# Order form field for the customer's organization name.
ORGANIZATION_FIELD = {
    "field_scope": "product",
    "field_name": "Organization Name",
    "field_type": "text",
    "required": "on",
    "show_order": "on",
}

POSTPAID_CODE, PREPAID_CODE = "1", "2"
SINGLE_CODE, MULTI_CODE = "1", "2"


def is_cloud() -> Column:
    """Return whether a product or server has the cloud server type that this library bills."""
    return col("server_type").eqNullSafe(CLOUD)


def link_billing_type(billing_code: Column | str) -> Column:
    """Map a billing code to a new link's billing type, defaulting to postpaid."""
    return when(as_column(billing_code) == PREPAID_CODE, "prepaid").otherwise(
        "postpaid"
    )


def parse_product_terms(products: DataFrame) -> DataFrame:
    """Parse the products' string options into typed billing terms.

    Missing due days make an invoice due immediately, and zero trial days disable trials.
    """
    billing_code = col("billing_code")
    return products.select(
        "product_id",
        "product_name",
        is_cloud().alias("is_cloud"),
        is_flag_set("taxable").alias("taxable"),
        when(billing_code == POSTPAID_CODE, "postpaid")
        .when(billing_code == PREPAID_CODE, "prepaid")
        .alias("billing_type"),
        (is_cloud() & col("org_type").eqNullSafe(SINGLE_CODE)).alias("is_single"),
        zeroifnull(day_count("due_days")).alias("due_days"),
        day_count("suspend_days").alias("suspend_days"),
        day_count("terminate_days").alias("terminate_days"),
        nullifzero(day_count("trial_days")).alias("trial_days"),
        "settings_json",
    )


def _parse_settings(settings_json: Column | str) -> Column:
    return build_deduplicated_map(
        map_entries(parse_json_strict(settings_json, JSON_OBJECT_TYPE))
    )


def parse_settings_by_server(settings_json: Column | str = "settings_json") -> Column:
    """Parse settings JSON into a map from server ID (as a string) to entry, or null if it is not a JSON object."""
    return transform_values(
        _parse_settings(settings_json),
        lambda _, entry: try_cast_variant(entry, SERVER_ENTRY_SCHEMA),
    )


def explode_server_entries(products: DataFrame) -> DataFrame:
    """Explode cloud product settings into one row per product and ``server_key`` with a non-null ``entry``."""
    entries = explode(parse_settings_by_server()).alias("server_key", "entry")
    return (
        products.where(is_cloud())
        .select("product_id", entries)
        .where("entry IS NOT NULL")
    )


def add_server_settings(services: DataFrame, products: DataFrame) -> DataFrame:
    """Return the services of cloud products with their server's settings ``entry``, or null if there is none.

    Settings are parsed once per product, not once per service.
    """
    return (
        services.join(products.where(is_cloud()), "product_id", "left_semi")
        .withColumn("server_key", col("server_id").cast("string"))
        .join(explode_server_entries(products), ["product_id", "server_key"], "left")
    )


def validate_edits(events: DataFrame, products: DataFrame) -> DataFrame:
    """Return deduplicated product edits with a skip ``reason``, which is null for valid edits."""
    edits = deduplicate_events(
        events, ["product_edit"], "product_id", "server_id", "settings_json"
    )
    skip_reason = first_matching_case(
        {
            "unknown_product": isnull("is_cloud"),
            "other_product": ~col("is_cloud"),
            "no_server": isnull("server_id"),
            "form_skipped": isnull("settings_json"),
            "bad_settings": isnull(
                parse_json_strict("settings_json", JSON_OBJECT_TYPE)
            ),
        }
    )
    product_lookup = products.select("product_id", is_cloud().alias("is_cloud"))
    return edits.join(product_lookup, "product_id", "left").select(
        *edits.columns, skip_reason.alias("reason")
    )


def merge_product_settings(products: DataFrame, edits: DataFrame) -> DataFrame:
    """Upsert valid ``edits`` into each product's settings and add the list of ``edited_servers``.

    An edit overwrites one server's entire entry. The option columns are set from the product's latest edit.
    """
    latest_edits = last_per_key(
        edits.where("reason IS NULL"), ["product_id", "server_id"], EVENT_ORDER
    )
    entry = struct(col("server_id").cast("string"), "settings_json")
    # Edits are already deduplicated per product and server, so the map size is bounded by the number of servers.
    changes = latest_edits.groupBy("product_id").agg(
        map_from_entries(sort_array(collect_list(entry))).alias("saved"),
        max_by("settings_json", struct(*EVENT_ORDER)).alias("latest"),
    )

    existing_entries = coalesce(
        _parse_settings("settings_json"), create_map().cast(JSON_OBJECT_TYPE)
    )
    unchanged_entries = map_filter(
        existing_entries, lambda server_key, _: ~map_contains_key("saved", server_key)
    )
    edited_entries = transform_values(
        "saved", lambda _, entry_json: try_parse_json(entry_json)
    )
    latest_entry = parse_json_strict("latest", JSON_OBJECT_TYPE)
    updates = {
        column: try_cast_variant(get_json_field(latest_entry, key), "string")
        for column, key in MIRRORED_OPTIONS.items()
    }
    updates["settings_json"] = to_json(
        to_variant_object(map_concat(unchanged_entries, edited_entries))
    )

    is_edited = isnotnull("latest")
    return (
        products.join(changes, "product_id", "left")
        .withColumns(
            {
                name: when(is_edited, new_value).otherwise(col(name))
                for name, new_value in updates.items()
            }
        )
        .select(*products.columns, map_keys("saved").alias("edited_servers"))
    )


def build_settings_overview(merged_products: DataFrame) -> DataFrame:
    """Flatten ``merge_product_settings`` output into one row per cloud product and server entry for review."""
    entries = explode(parse_settings_by_server()).alias("server_key", "entry")
    return (
        merged_products.where(is_cloud())
        .select("*", entries)
        .select(
            "product_id",
            "server_key",
            is_true(array_contains("edited_servers", col("server_key"))).alias(
                "edited"
            ),
            col("entry.BillingPlanDefault").alias("plan_id"),
            col("entry.Locale").alias("locale"),
            *MIRRORED_OPTIONS,
        )
    )


def ensure_org_fields(products: DataFrame) -> DataFrame:
    """Add the organization name field to multi-organization order forms that lack it, and flag ``field_added``."""

    def is_org_name_field(field: Column) -> Column:
        scope_matches, name_matches = (
            field[key].eqNullSafe(ORGANIZATION_FIELD[key])
            for key in ("field_scope", "field_name")
        )
        return scope_matches & name_matches

    is_multi_org = is_cloud() & col("org_type").eqNullSafe(MULTI_CODE)
    new_field = array(
        struct(*[lit(value).alias(key) for key, value in ORGANIZATION_FIELD.items()])
    )
    extended_fields = coalesce(concat("custom_fields", new_field), new_field)
    flagged_products = products.withColumn(
        "field_added",
        is_multi_org & ~is_true(exists("custom_fields", is_org_name_field)),
    )
    return flagged_products.withColumn(
        "custom_fields",
        when(col("field_added"), extended_fields).otherwise(col("custom_fields")),
    )


def explode_order_form_fields(products: DataFrame) -> DataFrame:
    """Explode ``ensure_org_fields`` output into one row per order form field, flagging the added ones."""
    fields = products.select("*", posexplode("custom_fields").alias("index", "field"))
    position = col("index") + 1
    return fields.select(
        "product_id",
        position.alias("field_pos"),
        "field.field_scope",
        "field.field_name",
        "field.field_type",
        is_flag_set("field.required").alias("required"),
        is_flag_set("field.show_order").alias("show_order"),
        (col("field_added") & (position == size("custom_fields"))).alias("added"),
    )
