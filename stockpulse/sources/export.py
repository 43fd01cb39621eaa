"""The raw order export as CSV (header row, ISO-8859-1), with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse import schemas
from stockpulse.operators.keys import number_rows

# Header spelling of the export file, in the order of schemas.ORDER_LINES
# (without the input position, which is added on read).
EXPORT_HEADER = {
    "type": "Type",
    "days_for_shipping_real": "Days for shipping (real)",
    "days_for_shipment_scheduled": "Days for shipment (scheduled)",
    "delivery_status": "Delivery Status",
    "late_delivery_risk": "Late_delivery_risk",
    "order_date": "order date (DateOrders)",
    "order_id": "Order Id",
    "order_item_id": "Order Item Id",
    "product_card_id": "Product Card Id",
    "order_item_quantity": "Order Item Quantity",
    "order_status": "Order Status",
    "shipping_date": "shipping date (DateOrders)",
    "shipping_mode": "Shipping Mode",
    "customer_id": "Customer Id",
    "product_name": "Product Name",
    "category_name": "Category Name",
    "product_price": "Product Price",
    "customer_fname": "Customer Fname",
    "customer_lname": "Customer Lname",
    "customer_segment": "Customer Segment",
    "customer_country": "Customer Country",
    "customer_state": "Customer State",
    "customer_city": "Customer City",
    "customer_zipcode": "Customer Zipcode",
    "market": "Market",
    "order_country": "Order Country",
    "order_region": "Order Region",
    "order_state": "Order State",
    "order_city": "Order City",
    "order_zipcode": "Order Zipcode",
}


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the export CSV into the order_lines layout.

    Columns are found by their header names, whatever their order and whatever
    else the file holds, and cast to the declared types; text that does not fit
    gives null.

    The file has no position column. ``pos`` (1, 2, ...) follows the line
    order of the files: lines are ordered by file path, then the start of
    the split they were read from, then their order within the split, and
    numbered with the parallel dense numbering of ``operators.keys`` (Spark
    packs splits into tasks by size, so task order alone is not file order).
    """
    fields = [f for f in schemas.ORDER_LINES.fields if f.name != "pos"]
    raw = (
        spark.read.option("header", True)
        .option("encoding", "ISO-8859-1")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    located = raw.select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        *[F.col(f"`{EXPORT_HEADER[f.name]}`").try_cast(f.dataType).alias(f.name) for f in fields],
    )
    numbered = number_rows(located, ["_file", "_block", "_row"], "pos")
    return numbered.select("pos", *[f.name for f in fields])
