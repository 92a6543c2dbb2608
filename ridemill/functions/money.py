"""Monetary sums that do not depend on summation order.

Amounts are doubles. Summing them directly introduces floating-point error that varies with
partitioning and can break a tie between two zones. Whole cents stored as doubles sum exactly up
to 2**53, as fast as a plain sum and without decimal overflow errors.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Components of the total amount that both metered services report and store.
CHARGES = (
    "fare",
    "extra",
    "mta_tax",
    "tip",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
)


def to_cents(amount_col: str) -> Column:
    """Convert an amount to cents. Whole cents are exact, and fractional cents are preserved."""
    rounded = f"rint({amount_col} * 100)"
    return F.expr(f"if({rounded} / 100 = {amount_col}, {rounded}, {amount_col} * 100)")


def to_rounded_cents(amount: Column) -> Column:
    """Convert an amount to whole cents, rounding half away from zero."""
    return F.round(amount * 100)


def unexplained_cents(*charge_cols: str) -> Column:
    """Return ``total_amount`` minus the charges in whole cents, treating null charges as 0."""
    charges_sum = " + ".join(f"coalesce({charge_col}, 0)" for charge_col in charge_cols)
    return to_rounded_cents(F.expr(f"total_amount - ({charges_sum})"))


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_cents(amount_col: str) -> Column:
    """Sum ``amount_col`` over a group in cents, returning 0 if all values are null."""
    return sum_or_zero(to_cents(amount_col))


def from_cents(cents: Column | str) -> Column:
    """Convert cents to a currency amount."""
    return (F.col(cents) if isinstance(cents, str) else cents) / 100
