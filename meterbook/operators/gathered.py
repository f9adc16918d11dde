"""Compaction of usage records, so that several prepaid runs can share one scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from meterbook.functions.money import CHARGE_SUFFIX, signed_amount
from meterbook.functions.periods import Span
from meterbook.functions.times import window_start
from meterbook.operators.usage import (
    RECORD_KEY,
    filter_metered_in,
    bloom_prefilter_by_holders,
)
from meterbook.sources.scratch import materialize
from meterbook.sources.tables import (
    declared_schema,
    mark_deduplicated,
    is_free_of_copies,
)


def compact_usage_records(
    records: DataFrame, holders: DataFrame, objects: DataFrame, span: Span
) -> DataFrame:
    """Materialize a compact usage table that gives ``holders`` the same hourly costs in the span as ``records``.

    Records are deduplicated per owner and rewritten as net charges at the start of their window. Each keeps the
    earliest ``stored_at`` of its duplicates, so a run sees it if and only if it would have seen any of them.
    """
    holder_records = bloom_prefilter_by_holders(
        filter_metered_in(records, span), holders, objects
    )
    dedup_key = [*RECORD_KEY, "is_single", "owner_id", "stat_time", "amount"]
    charges = holder_records.withColumns(
        {"stat_time": window_start(), "amount": signed_amount()}
    ).select(*dedup_key, "stored_at")
    if not is_free_of_copies(records):
        charges = charges.groupBy(dedup_key).agg(F.min("stored_at").alias("stored_at"))
    columns = {name: col(name) for name in charges.columns} | {
        "cloud_user_id": expr("if(is_single, owner_id, NULL)"),
        "vdc_id": expr("if(is_single, NULL, owner_id)"),
        "metric": lit(f"net{CHARGE_SUFFIX}"),
    }
    schema = declared_schema("usage_records")
    projection = [
        columns.get(field.name, lit(None)).cast(field.dataType).alias(field.name)
        for field in schema
    ]
    return mark_deduplicated(materialize(charges).select(projection))
