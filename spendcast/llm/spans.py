"""Column expressions for text spans. Offsets are zero-based code points, with an exclusive end."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    element_at,
    floor,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    substr,
    substring,
    transform,
    when,
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` reads it per element."""
    return get(transform(array(value), func), 0)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's running sum or maximum in log n passes, rather than copying it n times."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(
                combine(x, get(acc, i - stride))
            ),
        )

    return bind_once(
        values,
        lambda xs: aggregate(
            sequence(lit(0), floor(log2(size(xs) + 1))), xs, scan_step
        ),
    )


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each span in ``text``, merging overlaps. ``spans`` must be sorted by ``start``."""

    def join_segments(max_ends: Column) -> Column:
        def get_preceding_segment(span: Column, i: Column) -> Column:
            previous_end = coalesce(get(max_ends, i - 1), lit(0))
            gap_length = span["start"] - previous_end
            return when(gap_length >= 0, substring(text, previous_end + 1, gap_length))

        suffix = substr(text, element_at(max_ends, -1) + 1)
        return array_join(
            array_append(transform(spans, get_preceding_segment), suffix), replacement
        )

    replaced_text = bind_once(prefix_scan(spans["end"], greatest), join_segments)
    return when(size(spans) > 0, replaced_text).otherwise(text)
