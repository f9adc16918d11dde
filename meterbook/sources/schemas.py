"""Declared schemas of the twelve input tables.

IDs that come from a cloud server (users, groups, machines, pools, records) are unique only in combination
with ``server_id``. Cloud-side amounts are in the base currency; invoices and credit are in the client's currency.
"""

SCHEMAS = {
    "servers": """
        server_id BIGINT, server_name STRING, server_type STRING, secure STRING, ip_address STRING,
        hostname STRING, disabled STRING, api_version DOUBLE, server_groups ARRAY<BIGINT>,
        cached_catalog STRING""",
    "products": """
        product_id BIGINT, product_name STRING, server_type STRING, taxable STRING, billing_code STRING,
        org_type STRING, due_days STRING, suspend_days STRING, terminate_days STRING, trial_days STRING,
        settings_json STRING,
        custom_fields ARRAY<STRUCT<
            field_scope: STRING, field_name: STRING, field_type: STRING, required: STRING, show_order: STRING
        >>""",
    "tax_rules": """
        rule_id BIGINT, tax_level INT, country_code STRING, state_code STRING, tax_rate DECIMAL(10,3)""",
    "billing_clients": """
        client_id BIGINT, first_name STRING, last_name STRING, email STRING, tax_exempt STRING,
        country_code STRING, state_code STRING, currency_code STRING, rate DECIMAL(10,5),
        money_prefix STRING, credit DECIMAL(26,12)""",
    "services": """
        service_id BIGINT, client_id BIGINT, server_id BIGINT, product_id BIGINT, status STRING,
        payment_method STRING, username STRING, reg_date DATE, next_due_date STRING,
        override_suspend STRING, override_until STRING, field_values ARRAY<STRING>""",
    "account_links": """
        link_id BIGINT, service_id BIGINT, client_id BIGINT, server_id BIGINT, cloud_user_id BIGINT,
        billing_type STRING, is_trial BOOLEAN, last_check TIMESTAMP""",
    "invoices": """
        invoice_id BIGINT, client_id BIGINT, status STRING, invoice_date DATE, due_date DATE,
        paid_at TIMESTAMP, subtotal DECIMAL(18,2), total DECIMAL(18,2), base_amount DECIMAL(26,12)""",
    "invoice_items": """
        item_id BIGINT, invoice_id BIGINT, service_id BIGINT, item_type STRING, amount DECIMAL(18,2),
        description STRING""",
    "cloud_objects": """
        seq BIGINT, server_id BIGINT, kind STRING, object_id BIGINT, parent_id BIGINT, label STRING,
        locale_code STRING""",
    "usage_records": """
        record_id BIGINT, server_id BIGINT, cloud_user_id BIGINT, vm_id BIGINT, vdc_id BIGINT,
        stat_time TIMESTAMP, stored_at TIMESTAMP, metric STRING, amount DECIMAL(20,12)""",
    "api_replies": """
        request_id BIGINT, attempt INT, server_id BIGINT, endpoint STRING, subject_id BIGINT,
        period_start TIMESTAMP, period_end TIMESTAMP, fetched_at TIMESTAMP, http_code INT, body STRING""",
    "module_events": """
        event_id BIGINT, event_time TIMESTAMP, kind STRING, service_id BIGINT, client_id BIGINT,
        server_id BIGINT, cloud_user_id BIGINT, link_id BIGINT, invoice_id BIGINT, product_id BIGINT,
        range_start STRING, range_end STRING, tz_offset INT, stage INT, settings_json STRING,
        error_text STRING""",
}

# The server type, product type and invoice item type that identify what this library bills.
CLOUD = "cloud"

# Columns that must be non-null in a feed row. Tables not listed here require only their first column.
REQUIRED_COLUMNS = {
    "usage_records": ("record_id", "server_id", "stored_at"),
    "api_replies": ("request_id", "attempt", "server_id", "fetched_at"),
    "module_events": ("event_id", "event_time", "kind"),
}
