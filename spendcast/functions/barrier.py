"""Optimizer barrier that prevents repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct


def with_optimizer_barrier(*columns: Column) -> Column:
    """Select ``columns`` so that they are evaluated once per row, however often they are used.

    Predicate pushdown copies a column's expression into every filter on that column, which would
    re-parse a message for each required field. Filters on a generator's output are not pushed
    down, and ``inline`` over a single-element array is a generator that leaves the rows unchanged.
    """
    return inline(array(struct(*columns)))
