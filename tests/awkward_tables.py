"""Small randomized edge-case input tables that satisfy the schema constraints but guarantee nothing else.

All data, including the malformed JSON and the email addresses, is synthetic. IDs are drawn from small
ranges to produce cross-server collisions, dangling references and conflicts. Timestamps cluster around
the boundaries that the jobs compare them against.
"""

import json
import random
from datetime import timedelta
from decimal import Decimal

from meterbook.functions.periods import DAY, HOUR, utc
from meterbook.operators.inventory import PARENT_KINDS
from meterbook.operators.replies import BILL_KEY

SERVERS = 3
PRODUCTS = 12
CLIENTS = 50
SERVICES = 220
USERS = 120
INVOICES = 500
OBJECT_COUNTS = {
    "user": USERS,
    "user_group": 6,
    "organization": 8,
    "vdc": 14,
    "vm": 8,
    "catalog": 8,
    "network": 10,
    "gateway": 6,
    "media": 6,
    "template": 6,
    "plan": 3,
    "company_plan": 2,
    "hypervisor": 2,
    "role": 3,
    "locale": 5,
}
BOUNDARY_TIMES = [
    utc(text)
    for text in (
        "2023-12-01 00:30",
        "2024-01-01 00:00",
        "2024-01-01 00:10",
        "2024-01-01 00:30",
        "2024-01-09 18:30",
        "2024-01-17 11:10",
        "2024-01-17 12:10",
        "2024-01-24 00:10",
        "2024-01-25 00:00",
        "2024-01-30 18:30",
        "2024-01-30 22:10",
        "2024-01-31 00:10",
        "2024-01-31 17:30",
        "2024-02-01 00:30",
    )
]
ONE_MICROSECOND = timedelta(microseconds=1)
FLAGS = ["on", "1", "1", "0", "", "ON", None]
NAMES = ["Kelva", "Kelva", "Kelva", "kelva", " Kelva", "Zoë {login}\n", "", None]
METRICS = ["vm_cost"] * 5 + [
    "Backup_cost",
    "vm_discount_due_to_free",
    "total_cost",
    "cpu_hours",
    "xcost",
    "",
    None,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all input tables. The output is deterministic for a given seed."""
    generator = _TableGenerator(seed)
    services = generator.services()
    links = generator.links(services)
    for link in links[5::12]:
        services[(link["service_id"] - 1) % SERVICES]["status"] = "Cancelled"
    invoices, items = generator.invoices(services)
    return {
        "servers": generator.servers(),
        "products": generator.products(),
        "tax_rules": generator.tax_rules(),
        "billing_clients": generator.clients(),
        "services": services,
        "account_links": links,
        "invoices": invoices,
        "invoice_items": items,
        "cloud_objects": generator.objects(),
        "usage_records": generator.with_copies(generator.records()),
        "api_replies": generator.with_copies(generator.replies(links)),
        "module_events": generator.with_copies(generator.events(services, links)),
    }


class _TableGenerator(random.Random):
    def one(self, *values):
        return self.choice(values)

    def mostly(self, value, fallback=None):
        return value if self.random() < 0.92 else fallback

    def some_id(self, max_id: int):
        return self.mostly(self.randint(1, max_id), self.one(None, 0, -1, max_id + 1))

    def amount(self, scale: int = 12) -> Decimal:
        return self.one(
            Decimal(1),
            Decimal(-1),
            Decimal(self.randint(-(10**scale), 9 * 10**scale)).scaleb(-scale),
        )

    def near_bound(self):
        return (
            self.choice(BOUNDARY_TIMES)
            + self.one(0, 0, 1, -1, 2, -3) * HOUR
            + self.one(0, 0, 1, -1) * ONE_MICROSECOND
        )

    def day(self):
        return self.mostly(
            (
                BOUNDARY_TIMES[-1]
                + self.one(0, 1, -1, 5, -6, -7, -8, -13, -14, -15, -40, -90) * DAY
            ).date()
        )

    def date_text(self):
        return self.one(
            "2024-02-01",
            "2024-02-02",
            "2024-01-05",
            "2024-02-30",
            "2024-2-9",
            "0000-00-00",
            "",
            None,
        )

    def day_count(self):
        return self.mostly(
            self.one("0", "7", "7", "14", "0010"),
            self.one(" 7", "7\n", "-1", "٧", "12345", "", None),
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows

    def sparse(self, values: dict) -> dict:
        sampled_items = [item for item in values.items() if self.random() < 0.85]
        return dict(self.sample(sampled_items, len(sampled_items)))

    def document(self, value):
        text = json.dumps(value)
        malformed = self.one(
            text[:-1],
            text + " x",
            text + text,
            f"[{text}]",
            text.replace('"', "'"),
            "null",
            "",
            None,
        )
        return text if self.random() < 0.85 else malformed

    def entry(self) -> dict:
        ids = ["1", "2", "3", "01", "9", ""]
        scalar_keys = (
            "HyperVisor",
            "BillingPlanDefault",
            "UserGroups",
            "OrganizationType",
            "BillingType",
            "DueDays",
        )
        list_fields = {
            key: self.choices(ids, k=self.randint(1, 3))
            for key in ("Roles", "GroupBillingPlans")
        }
        text_fields = {"Locale": "qé", "TimeZone": "UTC"}
        return self.sparse(
            {key: self.choice(ids) for key in scalar_keys} | list_fields | text_fields
        )

    def servers(self) -> list[dict]:
        return [
            {
                "server_id": server_id,
                "server_type": (
                    "cloud" if server_id <= SERVERS + 2 else self.one("Cloud", None)
                ),
                "secure": self.choice(FLAGS),
                "ip_address": self.one("192.0.2.1", "", None),
                "hostname": self.one("panel.example", "", None),
                "disabled": "on" if server_id == SERVERS + 2 else self.one("0", None),
                "api_version": self.one(5.99, 6.0, 6.1, 6.2, None),
                "server_groups": self.one([1, 1, None, 2], [3], [], None),
                "cached_catalog": self.document(
                    {"plan": {"1": "old", "2": ""}, "role": {}, "note": "stale"}
                ),
            }
            for server_id in range(1, SERVERS + 4)
        ]

    def products(self) -> list[dict]:
        org_name_field = {
            "field_scope": "product",
            "field_name": "Organization Name",
            "required": "1",
        }
        return [
            {
                "product_id": product_id,
                "product_name": self.choice(NAMES),
                "server_type": (
                    "cloud" if product_id < PRODUCTS else self.one("web", None)
                ),
                "taxable": self.choice(FLAGS),
                "billing_code": self.mostly(self.one("1", "2")),
                "org_type": self.mostly(str(product_id % 2 + 1)),
                **{
                    f"{name}_days": self.day_count()
                    for name in ("due", "suspend", "terminate", "trial")
                },
                "settings_json": self.document(
                    self.sparse({str(n): self.entry() for n in range(1, SERVERS + 1)})
                ),
                "custom_fields": self.one(
                    [org_name_field],
                    [None, org_name_field | {"field_scope": "client"}],
                    [],
                    None,
                ),
            }
            for product_id in range(1, PRODUCTS + 1)
        ]

    def place(self) -> dict:
        return {
            "country_code": self.one("QA", "QA", "QB", "qa", "", None),
            "state_code": self.one("N", "S", "", None),
        }

    def tax_rules(self) -> list[dict]:
        return [
            {
                "rule_id": rule_id,
                "tax_level": self.one(1, 1, 2, None),
                "tax_rate": self.one(rule_id, rule_id, None),
            }
            | self.place()
            for rule_id in self.sample(range(1, 99), 24)
        ]

    def clients(self) -> list[dict]:
        return [
            {
                "client_id": client_id,
                "first_name": self.choice(NAMES),
                "last_name": self.choice(NAMES),
                "email": self.one(
                    f"c{client_id}@mail.example",
                    f" C{client_id - 1}@mail.example",
                    "É@x",
                    "é@x",
                    " ",
                    None,
                ),
                "tax_exempt": self.one("on", "", "0", None),
                "currency_code": self.one("ZZA", "ZZB", None),
                "rate": self.mostly(
                    self.one("1", "1.25", "0.30771", "1532.4", "0.00001")
                ),
                "money_prefix": self.one("q$", "1,0 ", "", None),
                "credit": self.mostly(self.amount() * 9),
                **self.place(),
            }
            for client_id in range(1, CLIENTS + 1)
        ]

    def services(self) -> list[dict]:
        statuses = (
            ["Active"] * 9
            + ["Suspended"] * 5
            + ["Pending"] * 4
            + ["Terminated", "Fraud", "active", None]
        )
        return [
            {
                "service_id": service_id,
                "client_id": self.one(1, self.some_id(CLIENTS), self.some_id(CLIENTS)),
                "server_id": self.some_id(SERVERS),
                "product_id": self.some_id(PRODUCTS),
                "status": self.choice(statuses),
                "payment_method": self.one("card", "transfer", "", None),
                "reg_date": self.day(),
                "next_due_date": self.date_text(),
                "override_suspend": self.one("on", "0", None),
                "override_until": self.date_text(),
                "field_values": self.mostly(
                    [self.one("Kelva", "\x00\x0b Kelva\t\r\n", "\xa0Kelva", " ", None)],
                    [],
                ),
            }
            for service_id in range(1, SERVICES + 1)
        ]

    def links(self, services: list[dict]) -> list[dict]:
        links_by_user = {}
        for link_id in self.sample(range(1, 999), 500):
            service = self.choice(services)
            link = {
                "link_id": link_id,
                "service_id": self.mostly(service["service_id"], SERVICES + 1),
                "client_id": self.mostly(service["client_id"] or 1, 2),
                "server_id": self.mostly(service["server_id"] or 1, 2),
                "cloud_user_id": self.randint(0, USERS),
                "billing_type": self.one("prepaid", "postpaid"),
                "is_trial": self.one(True, False, None),
                "last_check": self.one(
                    None, self.near_bound(), utc("2024-01-30 22:10")
                ),
            }
            links_by_user[link["server_id"], link["cloud_user_id"]] = link
        return list(links_by_user.values())

    def invoices(self, services: list[dict]) -> tuple[list[dict], list[dict]]:
        invoices, items = [], []
        for invoice_id in range(1, INVOICES + 1):
            service = self.one(
                services[0], self.choice(services), self.choice(services)
            )
            invoices.append(
                {
                    "invoice_id": invoice_id,
                    "client_id": self.mostly(service["client_id"]),
                    "status": self.mostly(
                        self.one("Paid", "Paid", "Unpaid"), self.one("Cancelled", None)
                    ),
                    "invoice_date": self.day(),
                    "due_date": self.day(),
                    "paid_at": self.mostly(self.near_bound()),
                    "subtotal": self.one("5", "5", "7.5", None),
                    "total": self.mostly(self.amount(2)),
                    "base_amount": self.one(self.amount(), 0, None),
                }
            )
            for _ in range(self.one(0, 1, 1, 2, 3)):
                service_id = self.mostly(service["service_id"], self.some_id(SERVICES))
                item_type = self.one("cloud", "cloud", "cloud", "addon", None)
                items.append(
                    {
                        "invoice_id": self.mostly(invoice_id),
                        "service_id": service_id,
                        "item_type": item_type,
                    }
                )
        self.shuffle(items)
        return invoices, [
            item | {"item_id": item_id} for item_id, item in enumerate(items)
        ]

    def objects(self) -> list[dict]:
        objects = [
            {
                "server_id": server_id,
                "kind": kind,
                "object_id": object_id,
                "parent_id": self.some_id(OBJECT_COUNTS.get(PARENT_KINDS.get(kind), 2)),
                "label": self.choice(NAMES),
                "locale_code": self.one("qa", "qa", "EN", "en", "", None),
            }
            for server_id in range(1, SERVERS + 1)
            for kind, count in OBJECT_COUNTS.items()
            for object_id in range(count + 1)
            if self.random() < 0.9
        ]
        self.shuffle(objects)
        return [row | {"seq": seq} for seq, row in enumerate(objects)]

    def records(self) -> list[dict]:
        records = []
        for server_id in range(1, SERVERS + 1):
            for record_id in range(3000):
                stat_time = self.one(
                    self.near_bound(), BOUNDARY_TIMES[0] + self.randint(0, 1500) * HOUR
                )
                user_id, vm_id, vdc_id = (
                    self.some_id(OBJECT_COUNTS[kind]) for kind in ("user", "vm", "vdc")
                )
                owner_ids = self.one(
                    (user_id, vm_id, None),
                    (user_id, None, None),
                    (None, None, vdc_id),
                    (user_id, vm_id, vdc_id),
                )
                records.append(
                    {
                        "record_id": record_id,
                        "server_id": server_id,
                        **dict(zip(("cloud_user_id", "vm_id", "vdc_id"), owner_ids)),
                        "stat_time": self.mostly(stat_time),
                        "stored_at": stat_time
                        + self.one(0, 0, 1, 2, -1, 100) * HOUR
                        + self.one(0, 0, 1, -1) * ONE_MICROSECOND,
                        "metric": self.choice(METRICS),
                        "amount": self.mostly(
                            self.mostly(self.amount(), self.amount() * 50)
                        ),
                    }
                )
        return records

    def figure(self):
        number = float(self.amount(6))
        return self.mostly(
            self.one(number, number, 100, str(number), 2.5e-7),
            self.one(None, "n/a", True, [1], {}),
        )

    def totals(self) -> dict:
        return {"total_cost": self.figure(), "total_cost_with_discount": self.figure()}

    def statistics(self):
        vm_entries = [
            self.sparse({"virtual_machine_id": self.randint(0, 9), **self.totals()})
            for _ in range(3)
        ]
        metrics = {
            name: self.figure()
            for name in ("vm_cost", "Backup_cost", "user_resources_cost", "a.b 'c'")
        }
        vm_stats = self.mostly([*vm_entries, None], self.one({}, "[]"))
        user_stat = {"user_id": 7, "vm_stats": vm_stats, **metrics, **self.totals()}
        return {
            "user_stat": self.mostly(
                self.sparse(user_stat), self.one({}, [], "{}", "", None)
            )
        }

    def bills(self):
        bills = [
            self.sparse(
                {"month": self.one(1, 1, 1.0, 2, 13, 1.5, None), "cost": self.figure()}
            )
            for _ in range(4)
        ]
        return [
            self.mostly({BILL_KEY: self.mostly(bill, "{}")}, self.one(None, 3, {}))
            for bill in bills
        ]

    def replies(self, links: list[dict]) -> list[dict]:
        requests = []
        for link in links * 2:
            user_request = {
                "server_id": link["server_id"],
                "endpoint": "user_statistics",
                "subject_id": link["cloud_user_id"],
            }
            hours = [
                self.one(BOUNDARY_TIMES[2], BOUNDARY_TIMES[10])
                + self.one(-1, 0, 0, 1, 2) * HOUR
                for _ in range(3)
            ]
            periods = [(BOUNDARY_TIMES[3], BOUNDARY_TIMES[-1])] + [
                (self.mostly(hour, hour + ONE_MICROSECOND), hour + HOUR)
                for hour in hours
            ]
            requests += [
                user_request | {"period_start": start, "period_end": end}
                for start, end in periods
            ]
        for _ in range(60):
            group_request = {
                "server_id": self.randint(1, SERVERS),
                "subject_id": self.randint(0, 6),
            }
            year_period = {
                "period_start": BOUNDARY_TIMES[1] - self.one(0, 0, 1) * ONE_MICROSECOND,
                "period_end": utc("2025-01-01"),
            }
            requests.append(
                group_request
                | year_period
                | {"endpoint": self.mostly("monthly_bills", "status")}
            )
        self.shuffle(requests)
        return [
            request
            | {
                "request_id": request_id,
                "attempt": attempt,
                "subject_id": self.mostly(request["subject_id"], 1),
                "period_end": self.mostly(request["period_end"], BOUNDARY_TIMES[4]),
                "fetched_at": self.near_bound(),
                "http_code": self.one(200, 200, 200, 503, None),
                "body": self.document(
                    self.statistics()
                    if request["endpoint"] == "user_statistics"
                    else self.bills()
                ),
            }
            for request_id, request in enumerate(requests)
            for attempt in self.sample(range(1, 6), self.one(1, 1, 2, 3))
        ]

    def range_text(self):
        malformed = self.one(
            "",
            "2024-01-10",
            "2024-02-30 00:00",
            "2024-01-10 24:00",
            "2024-01-10 00:00\n",
        )
        return self.mostly(
            self.mostly(f"{self.choice(BOUNDARY_TIMES):%Y-%m-%d %H:%M}"), malformed
        )

    def events(self, services: list[dict], links: list[dict]) -> list[dict]:
        counts = {
            "create": 300,
            "suspend": 150,
            "unsuspend": 90,
            "terminate": 140,
            "link": 90,
            "relink": 160,
        }
        counts |= {
            "service_deleted": 15,
            "delete_result": 200,
            "invoice_created": 90,
            "invoice_paid": 700,
        }
        counts |= {
            "payment_result": 700,
            "product_edit": 14,
            "catalog_reset": 1,
            "statement": 600,
        }
        kinds = [kind for kind, count in counts.items() for _ in range(count)]
        self.shuffle(kinds)
        events = []
        for event_id, kind in enumerate(kinds):
            service = self.one(
                self.choice(links[:3]), self.choice(services), self.choice(services)
            )
            events.append(
                {
                    "event_id": event_id,
                    "event_time": self.near_bound(),
                    "kind": kind,
                    **{
                        key: self.mostly(service[key])
                        for key in ("service_id", "client_id", "server_id")
                    },
                    "cloud_user_id": self.some_id(USERS),
                    "link_id": self.mostly(self.choice(links)["link_id"]),
                    "invoice_id": self.one(
                        1, self.some_id(INVOICES), self.some_id(INVOICES)
                    ),
                    "product_id": self.some_id(PRODUCTS),
                    "range_start": self.range_text(),
                    "range_end": self.range_text(),
                    "tz_offset": self.one(0, None, 60, -345),
                    "stage": self.one(1, 2, 10, None),
                    "settings_json": self.document(self.entry()),
                    "error_text": self.one("busy", "gone; really", " ", "", None),
                }
            )
        return events
