"""Column names and declared schemas shared across the package."""

REQUIRED_COLUMNS = ("event_ts", "user_id", "event_type", "item_id")
EVENT_COLUMNS = (
    *REQUIRED_COLUMNS,
    "invoice_id",
    "stock_code",
    "description",
    "quantity",
    "unit_price",
)

# Model input columns, in feature vector order.
FEATURE_COLUMNS = (
    "total_interactions",
    "unique_items_viewed",
    "active_days_count",
    "recency_days",
    "avg_daily_activity",
    "interaction_per_item",
    "loyalty_score",
)
# Future spending is TARGET in the feature table, and LABEL in training input and logged scores.
TARGET = "total_spending"
LABEL = "target_revenue"

PURCHASE = "purchase"
PRICE_TYPE = "decimal(18,4)"

# Expected header of the shop's CSV exports.
EXPORT_HEADER = (
    "Invoice",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "Price",
    "Customer ID",
    "Country",
)

EXPORT_LINE_SCHEMA = (
    "line_id bigint, file_name string, line_no bigint, line_text string"
)
MESSAGE_SCHEMA = (
    "message_id bigint, topic_partition bigint, topic_offset bigint, broker_ts timestamp, "
    "payload string"
)
EVENT_SCHEMA = (
    "event_ts timestamp, user_id string, event_type string, item_id string, invoice_id string, "
    f"stock_code string, description string, quantity int, unit_price {PRICE_TYPE}"
)
LOADED_EVENT_SCHEMA = f"load_no int, {EVENT_SCHEMA}"
SILVER_EVENT_SCHEMA = f"{EVENT_SCHEMA}, amount decimal(29,4)"
SILVER_TABLE_SCHEMA = f"{SILVER_EVENT_SCHEMA}, event_date date"
CUSTOMER_SCHEMA = (
    "user_id string, total_interactions bigint, unique_items_viewed bigint, "
    "active_days_count bigint, recency_days bigint, avg_daily_activity double, "
    "interaction_per_item double, loyalty_score double"
)
FEATURE_TABLE_SCHEMA = f"{CUSTOMER_SCHEMA}, {TARGET} double"
LABELLED_CUSTOMER_SCHEMA = f"{CUSTOMER_SCHEMA}, {LABEL} double"
MODEL_RUN_SCHEMA = "run_id bigint, model_type string, started_at timestamp"
SCORE_SCHEMA = f"run_id bigint, user_id string, {LABEL} double, prediction double"
