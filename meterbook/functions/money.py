"""Exact monetary arithmetic. Amounts are kept as decimals and rounded only for display."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    lit,
    regexp_replace,
    split,
    substring_index,
    when,
)

from meterbook.functions.text import as_column

METERED_DECIMAL = "decimal(20,12)"
# Base currency. Multiplying by a DECIMAL(10,5) rate yields CONVERTED_DECIMAL, within Spark's 38-digit precision limit.
BASE_DECIMAL = "decimal(26,12)"
CONVERTED_DECIMAL = "decimal(37,17)"
BALANCE_DECIMAL = "decimal(38,17)"
CENTS_DECIMAL = "decimal(28,2)"

CHARGE_SUFFIX = "_cost"
DISCOUNT_SUFFIX = "_discount_due_to_free"


@dataclass(frozen=True)
class MoneyStyle:
    """Formatting options for amounts on statements."""

    decimals: int = 2
    decimal_mark: str = ","
    thousands_mark: str = " "
    symbol_first: bool = True


def cast_or_zero(amount: Column | str, money_type: str = BASE_DECIMAL) -> Column:
    """Cast the amount to ``money_type``, replacing null with 0."""
    return coalesce(as_column(amount).cast(money_type), lit(0).cast(money_type))


def total(amount: Column | str, money_type: str = BASE_DECIMAL) -> Column:
    """Aggregate function: return the sum as ``money_type``, or 0 if there are no non-null values."""
    return cast_or_zero(F.sum(amount), money_type)


def convert_currency(amount: Column | str, rate: Column | str = "rate") -> Column:
    """Convert a base-currency amount to the client's currency without rounding."""
    return as_column(amount).cast(BASE_DECIMAL) * as_column(rate)


def is_charge(metric: Column | str = "metric") -> Column:
    """Return whether the metric is a charge, which is added to the bill."""
    return as_column(metric).endswith(CHARGE_SUFFIX)


def is_discount(metric: Column | str = "metric") -> Column:
    """Return whether the metric is a discount, which is subtracted from the bill."""
    return as_column(metric).endswith(DISCOUNT_SUFFIX)


def signed_amount() -> Column:
    """Return a usage record's billable amount: unchanged for a charge, negated for a discount, otherwise 0."""
    amount = col("amount")
    return cast_or_zero(
        when(is_charge(), amount).when(is_discount(), -amount), METERED_DECIMAL
    )


def format_plain_decimal(amount: Column) -> Column:
    """Format a decimal without an exponent, digit grouping or trailing zeros, e.g. 0.5, 112.5, 100."""
    return regexp_replace(amount.try_cast("string"), r"(\.[0-9]*[1-9])0+$|\.0+$", "$1")


def format_money(
    amount: Column | str, symbol: Column | str, money_format: MoneyStyle = MoneyStyle()
) -> Column:
    """Format an amount with its currency symbol, rounding half away from zero and never showing negative zero."""
    rounded = F.round(amount, money_format.decimals).try_cast("string")
    integer_part = substring_index(rounded, ".", 1)
    number = array_join(
        split(integer_part, r"(?<=[0-9])(?=([0-9]{3})+$)"), money_format.thousands_mark
    )
    if money_format.decimals:
        number = concat(
            number, lit(money_format.decimal_mark), substring_index(rounded, ".", -1)
        )
    symbol = coalesce(symbol, lit(""))
    return (
        concat(symbol, number) if money_format.symbol_first else concat(number, symbol)
    )
