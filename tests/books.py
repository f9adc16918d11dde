"""Test data builder for hand-written input tables. All names and addresses are synthetic."""

import json
from collections import defaultdict
from collections.abc import Callable
from itertools import count
from pathlib import Path

from pyspark.sql import SparkSession

from meterbook import Tables
from meterbook.operators.replies import BILL_KEY
from tests.support import collect_sorted_rows, write_tables

SINGLE, MULTI = 1, 2
JANUARY = {"period_start": "2024-01-01 00:30", "period_end": "2024-02-01 00:30"}


class BillingDataBuilder:
    """Build input tables, pre-populated with server 1, client 1 (rate 1), and the SINGLE and MULTI products."""

    def __init__(self, spark: SparkSession, base_dir: Path):
        self._spark = spark
        self._folder = base_dir
        self._numbers = count(1)
        self._rows = defaultdict(dict)
        self.put("servers", server_id=1, server_type="cloud", api_version=6.2)
        self.client(1)
        self.product(SINGLE, org_type="1")
        self.product(MULTI, org_type="2")

    def put(self, table: str, **row) -> int:
        """Upsert a row, using its first value as the key, and return that key."""
        key = next(iter(row.values()))
        self._rows[table].setdefault(key, {}).update(row)
        return key

    def tables(self) -> Tables:
        """Write the current rows to a new directory and return the resulting tables."""
        rows = {name: list(table.values()) for name, table in self._rows.items()}
        return write_tables(
            self._spark, self._folder / f"tables{next(self._numbers)}", **rows
        )

    def again(self, table: str, **overrides) -> None:
        """Append a duplicate of the table's last row, with optional overrides, to simulate redelivery."""
        *_, last_row = self._rows[table].values()
        self._rows[table][object()] = last_row | overrides

    def ask(self, query: Callable, *columns: str) -> list[tuple]:
        """Run a predefined query on the current rows and return the sorted result."""
        return collect_sorted_rows(query(self._spark, self.tables().folder), *columns)

    def client(self, client_id: int, **overrides) -> None:
        defaults = {
            "rate": 1,
            "credit": 100,
            "money_prefix": "$",
            "email": f"c{client_id}@mail.example",
        }
        self.put("billing_clients", client_id=client_id, **defaults | overrides)

    def product(self, product_id: int, **overrides) -> None:
        defaults = {
            "product_name": "Plan",
            "server_type": "cloud",
            "suspend_days": "7",
            "terminate_days": "14",
        }
        self.put("products", product_id=product_id, **defaults | overrides)

    def service(self, service_id: int, **overrides) -> None:
        defaults = {
            "client_id": 1,
            "server_id": 1,
            "product_id": SINGLE,
            "status": "Active",
            "payment_method": "card",
        }
        self.put("services", service_id=service_id, **defaults | overrides)

    def account(
        self,
        account_id: int,
        billing_type: str = "postpaid",
        link: dict | None = None,
        **service_overrides,
    ) -> None:
        """Add a service and its account link, using ``account_id`` as the service, link and cloud user ID."""
        self.service(account_id, **service_overrides)
        foreign_keys = {
            key: self._rows["services"][account_id][key]
            for key in ("service_id", "client_id", "server_id")
        }
        defaults = foreign_keys | {
            "cloud_user_id": account_id,
            "billing_type": billing_type,
        }
        self.put("account_links", link_id=account_id, **defaults | (link or {}))

    def listed(
        self, kind: str, object_id: int, parent_id: int | None = None, **overrides
    ) -> None:
        defaults = {
            "server_id": 1,
            "kind": kind,
            "object_id": object_id,
            "parent_id": parent_id,
        }
        self.put(
            "cloud_objects",
            seq=next(self._numbers),
            **defaults | {"label": f"{kind} {object_id}"} | overrides,
        )

    def organization(
        self, org_id: int, users: list[int], pools: list[int], label: str = "Acme"
    ) -> None:
        """Add a user group and its organization, both with ID ``org_id``, along with their users and VDCs."""
        self.listed("user_group", org_id, label=label)
        self.listed("organization", org_id, org_id)
        for kind, ids in (("user", users), ("vdc", pools)):
            for object_id in ids:
                self.listed(kind, object_id, org_id)

    def record(self, stat_time: str | None, amount, **overrides) -> None:
        defaults = {
            "server_id": 1,
            "stat_time": stat_time,
            "stored_at": stat_time,
            "metric": "vm_cost",
            "amount": amount,
        }
        self.put("usage_records", record_id=next(self._numbers), **defaults | overrides)

    def reply(self, subject_id: int, body, **overrides) -> None:
        defaults = {
            "attempt": 1,
            "server_id": 1,
            "endpoint": "user_statistics",
            "subject_id": subject_id,
            **JANUARY,
        }
        defaults |= {
            "fetched_at": "2024-02-01",
            "http_code": 200,
            "body": json.dumps(body),
        }
        self.put("api_replies", request_id=next(self._numbers), **defaults | overrides)

    def bills(self, group_id: int, *bills: tuple) -> None:
        body = [{BILL_KEY: {"month": month, "cost": cost}} for month, cost in bills]
        self.reply(
            group_id,
            body,
            endpoint="monthly_bills",
            period_start="2024-01-01",
            period_end="2025-01-01",
        )

    def invoice(
        self, service_id: int, status: str, item_type: str = "cloud", **overrides
    ) -> int:
        defaults = {
            "client_id": 1,
            "status": status,
            "due_date": "2024-01-10",
            "base_amount": 5,
        }
        invoice_id = self.put(
            "invoices", invoice_id=next(self._numbers), **defaults | overrides
        )
        self.item(invoice_id, service_id, item_type)
        return invoice_id

    def item(self, invoice_id: int, service_id: int, item_type: str = "cloud") -> None:
        row = {
            "invoice_id": invoice_id,
            "service_id": service_id,
            "item_type": item_type,
        }
        self.put("invoice_items", item_id=next(self._numbers), **row)

    def event(self, kind: str, **overrides) -> int:
        defaults = {
            "event_time": "2024-01-20",
            "kind": kind,
            "server_id": 1,
            "client_id": 1,
        }
        return self.put(
            "module_events", event_id=next(self._numbers), **defaults | overrides
        )
