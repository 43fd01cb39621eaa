"""Declared schemas of every table the jobs read or write."""

from pyspark.sql import types as T

ORDER_LINES = T.StructType(
    [
        T.StructField("pos", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("days_for_shipping_real", T.IntegerType()),
        T.StructField("days_for_shipment_scheduled", T.IntegerType()),
        T.StructField("delivery_status", T.StringType()),
        T.StructField("late_delivery_risk", T.IntegerType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("order_item_id", T.LongType()),
        T.StructField("product_card_id", T.LongType()),
        T.StructField("order_item_quantity", T.IntegerType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("shipping_date", T.StringType()),
        T.StructField("shipping_mode", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category_name", T.StringType()),
        T.StructField("product_price", T.DecimalType(10, 2)),
        T.StructField("customer_fname", T.StringType()),
        T.StructField("customer_lname", T.StringType()),
        T.StructField("customer_segment", T.StringType()),
        T.StructField("customer_country", T.StringType()),
        T.StructField("customer_state", T.StringType()),
        T.StructField("customer_city", T.StringType()),
        T.StructField("customer_zipcode", T.DoubleType()),
        T.StructField("market", T.StringType()),
        T.StructField("order_country", T.StringType()),
        T.StructField("order_region", T.StringType()),
        T.StructField("order_state", T.StringType()),
        T.StructField("order_city", T.StringType()),
        T.StructField("order_zipcode", T.DoubleType()),
    ]
)

# The order topic as delivered: one row per received record.
ORDER_MESSAGES = T.StructType(
    [
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("msg_value", T.StringType()),
        T.StructField("arrival_ts", T.TimestampType()),
    ]
)

# The 14-field JSON order event carried in msg_value, in wire order.
ORDER_EVENT = T.StructType(
    [
        T.StructField("transaction_type", T.StringType()),
        T.StructField("real_shipping_days", T.IntegerType()),
        T.StructField("scheduled_shipping_days", T.IntegerType()),
        T.StructField("delivery_status", T.StringType()),
        T.StructField("late_risk", T.IntegerType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("item_quantity", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("shipping_data", T.StringType()),
        T.StructField("shipping_mode", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("retailer_id", T.LongType()),
    ]
)
EVENT_FIELDS = [f.name for f in ORDER_EVENT.fields]

PRODUCT_CATALOG = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("product_price", T.DecimalType(10, 2)),
    ]
)

RETAILER_SITES = T.StructType(
    [
        T.StructField("retailer_id", T.LongType()),
        T.StructField("retailer_name", T.StringType()),
        T.StructField("retailer_country", T.StringType()),
        T.StructField("retailer_state", T.StringType()),
        T.StructField("retailer_city", T.StringType()),
    ]
)

STOCK_SNAPSHOT = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("retailer_id", T.LongType()),
        T.StructField("quantity_on_hand", T.IntegerType()),
        T.StructField("reorder_level", T.IntegerType()),
    ]
)

FORECAST_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("product_ids", T.ArrayType(T.LongType())),
        T.StructField("retailer_ids", T.ArrayType(T.LongType())),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("forecast_duration", T.IntegerType()),
    ]
)

VIEW_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("preset", T.StringType()),
        T.StructField("end_date", T.DateType()),
    ]
)

LOAD_MARKS = T.StructType(
    [
        T.StructField("module", T.StringType()),
        T.StructField("created", T.BooleanType()),
    ]
)

REPLAY_STATE = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("num_sent", T.LongType()),
    ]
)

TABLES = {
    "order_lines": ORDER_LINES,
    "order_messages": ORDER_MESSAGES,
    "product_catalog": PRODUCT_CATALOG,
    "retailer_sites": RETAILER_SITES,
    "stock_snapshot": STOCK_SNAPSHOT,
    "forecast_requests": FORECAST_REQUESTS,
    "view_requests": VIEW_REQUESTS,
    "load_marks": LOAD_MARKS,
    "replay_state": REPLAY_STATE,
}

# Output of the daily aggregate job (the store's daily_aggregates table).
DAILY_AGGREGATES = T.StructType(
    [
        T.StructField("ds", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("retailer_id", T.LongType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("avg_real_shipping_days", T.DoubleType()),
        T.StructField("avg_scheduled_shipping_days", T.DoubleType()),
        T.StructField("avg_late_risk", T.DoubleType()),
        T.StructField("total_item_quantity", T.IntegerType()),
    ]
)
