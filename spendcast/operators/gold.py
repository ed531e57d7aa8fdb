"""Gold-layer business aggregates over complete events."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    row_number,
    struct,
    timestamp_micros,
    trunc,
    unix_micros,
)

from spendcast.functions.money import amount, is_purchase, sum_amount
from spendcast.functions.utc import HOUR, MINUTE, floor_timestamp, to_micros, utc_date
from spendcast.operators.cleaning import drop_incomplete
from spendcast.operators.lookups import join_summary


def gold_counts(
    events: DataFrame, size: timedelta = MINUTE, by: Sequence[str] = ()
) -> DataFrame:
    """Count events per tumbling event-time window (start inclusive, end exclusive)."""
    start = floor_timestamp("event_ts", size)
    end = timestamp_micros(unix_micros(start) + to_micros(size))
    by_window = events.groupBy(
        start.alias("window_start"), end.alias("window_end"), *by
    )
    return by_window.agg(count("*").alias("event_count"))


def compute_daily_revenue(events: DataFrame) -> DataFrame:
    """Compute daily line, invoice and buyer counts, gross revenue, refunds and net revenue."""
    by_date = events.filter(is_purchase()).groupBy(
        utc_date("event_ts").alias("event_date")
    )
    return by_date.agg(
        count("*").alias("line_count"),
        count_distinct("invoice_id").alias("invoice_count"),
        count_distinct("user_id").alias("buyer_count"),
        sum_amount(amount() > 0).alias("gross_revenue"),
        sum_amount(amount() < 0).alias("refunds"),
        sum_amount().alias("net_revenue"),
    )


def compute_top_products(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's ``top_n`` products by net revenue, breaking ties by lowest item ID.

    The distinct buyer count is the only expensive metric, so it is computed for the top products
    only. The rank filter lets each task keep just its local top N before the shuffle by month.
    """
    sales = drop_incomplete(events.filter(is_purchase()), ["quantity", "unit_price"])
    sales = sales.withColumn("month_start", trunc(utc_date("event_ts"), "month"))
    keys = ["month_start", "item_id"]
    rank_window = Window.partitionBy("month_start").orderBy(
        desc("net_revenue"), "item_id"
    )
    top_products = (
        sales.groupBy(keys)
        .agg(sum_amount().alias("net_revenue"), F.sum("quantity").alias("net_units"))
        .withColumn("revenue_rank", row_number().over(rank_window))
        .filter(col("revenue_rank") <= top_n)
    )
    return (
        join_summary(sales.select(*keys, "user_id"), top_products, keys)
        .groupBy("month_start", "revenue_rank", "item_id", "net_revenue", "net_units")
        .agg(count_distinct("user_id").alias("buyer_count"))
    )


def add_stored_counts(
    counts: DataFrame,
    stored_counts: DataFrame,
    keys: Sequence[str],
    metric_cols: Sequence[str],
) -> DataFrame:
    """Increment ``metric_cols`` in ``counts`` by the matching ``stored_counts`` values, if any."""
    stored_metrics = stored_counts.select(*keys, struct(*metric_cols).alias("_stored"))
    totals = {
        name: col(name) + coalesce(col("_stored")[name], lit(0)) for name in metric_cols
    }
    return (
        counts.join(stored_metrics, list(keys), "left")
        .withColumns(totals)
        .select(counts.columns)
    )


def compute_hourly_upserts(loads: DataFrame, stored_counts: DataFrame) -> DataFrame:
    """Compute the rows that each successive load upserts into the stored hourly counts.

    A group has one row per load that affects it, with its running totals as of that ``last_load``.
    """
    keys = ["hour_start", "event_type"]
    running_window = Window.partitionBy("window_start", "event_type").orderBy("load_no")
    running_totals = gold_counts(loads, HOUR, ["event_type", "load_no"]).select(
        col("window_start").alias("hour_start"),
        "event_type",
        F.sum("event_count").over(running_window).alias("event_count"),
        count("*").over(running_window).alias("load_count"),
        col("load_no").alias("last_load"),
    )
    return add_stored_counts(
        running_totals, stored_counts, keys, ["event_count", "load_count"]
    )
