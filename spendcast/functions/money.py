"""Monetary expressions. Amounts stay decimal so that sums are exact and order-independent."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from spendcast.schemas import PURCHASE


def amount() -> Column:
    """Return the line item amount: negative for a refund, null if quantity or price is null."""
    return col("quantity") * col("unit_price")


def is_purchase() -> Column:
    """Return whether an event is a purchase. Views and carts have prices but are not spending."""
    return col("event_type") == PURCHASE


def sum_amount(condition: Column | None = None) -> Column:
    """Sum the amounts of the rows matching ``condition`` (default: all); 0 if there are none."""
    included_amount = amount() if condition is None else when(condition, amount())
    return coalesce(F.sum(included_amount), lit(0).cast("decimal(38,4)"))
