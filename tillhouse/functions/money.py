"""Parsing and arithmetic for amounts in Brazilian reais, stored as exact decimals from ingestion onward."""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"


def parse_money(text: Column | str) -> Column:
    """Parse ``R$ 1.234,56`` as 1234.56. Return null for malformed or out-of-range amounts."""
    # Fast path: nearly all amounts use the standard format, which needs one regex match instead of two rewrites.
    is_standard_format = F.regexp_like(text, F.lit(r"\AR\$ ?[0-9.]++,[0-9]++\z"))
    standard_amount = F.replace(F.substr(text, F.lit(3)), F.lit("."))
    cleaned = F.regexp_replace(text, r"(?U)R\$|[\s.]", "")
    fallback_amount = F.regexp_extract(
        cleaned, r"\A-?(?:[0-9]++,?[0-9]*+|,[0-9]++)\z", 0
    )
    return F.replace(
        F.when(is_standard_format, standard_amount).otherwise(fallback_amount),
        F.lit(","),
        F.lit("."),
    ).try_cast(AMOUNT_TYPE)


def to_cents(amount: Column | str) -> Column:
    """Cast a floating-point amount to a two-place decimal, rounding half away from zero."""
    return (F.col(amount) if isinstance(amount, str) else amount).try_cast(TOTAL_TYPE)


def sum_amounts(amount: Column | str) -> Column:
    """Aggregate function: sum decimal amounts, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)


def difference(left: str, right: str) -> Column:
    """Return ``left - right`` as ``TOTAL_TYPE``."""
    return (F.col(left) - F.col(right)).cast(TOTAL_TYPE)


def ratio(numerator: str, denominator: str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0."""
    return F.try_divide(
        F.col(numerator).cast("double"), F.col(denominator).cast("double")
    )
