"""Display labels and description formats for invoices."""

from dataclasses import dataclass

from meterbook.functions.periods import LOCAL_TIME_FORMAT

# Display labels for the most common metrics. Others fall back to the metric name unless the caller supplies a label.
METRIC_LABELS = {
    "vm_cost": "Virtual Servers Cost",
    "backup_cost": "Backups Cost",
    "total_cost": "Total Cost",
}


@dataclass(frozen=True)
class Wording:
    """Headings for a line item's description, and the ``strftime`` format of its billing period."""

    product: str = "Product: "
    period: str = "Period: "
    time_format: str = LOCAL_TIME_FORMAT
