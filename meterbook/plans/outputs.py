"""Output tables shared by several jobs. The first five are updated input tables, read by ``Tables.updated_from``."""

from meterbook.sources.store import Output
from meterbook.sources.tables import USAGE_PARTITION

SERVICES = Output("services", key=["service_id"])
ACCOUNT_LINKS = Output("account_links")
PRODUCTS = Output("products")
INVOICES = Output("invoices")
INVOICE_ITEMS = Output("invoice_items")

CORRUPT_LINES = Output("damaged_lines", key=["feed", "line_sha256"])
_SUM_KEY = ["period_start", "server_id", "cloud_user_id", "vm_id", "vdc_id"]
HOUR_SUMS, DAY_SUMS = (
    Output(f"usage_{grain}_sums", _SUM_KEY, USAGE_PARTITION, unique_writes=True)
    for grain in ("hour", "day")
)
# Metadata key for the high-water mark of these aggregates: the latest stored_at they include, in microseconds.
SUMMED_UNTIL_KEY = "usage summed until"
