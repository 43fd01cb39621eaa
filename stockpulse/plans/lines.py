"""Line-level jobs over the raw order export.

Every job here starts from ``distinct_lines``: one row per order line
(``order_item_id``), repeats of a line dropped, keeping the smallest ``pos``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.functions import address, dates
from stockpulse.operators.dedup import distinct_lines, keep_first


DATE_COLUMNS = ["order_date", "shipping_date"]
CUSTOMER_ADDRESS = ["customer_city", "customer_state", "customer_country"]
EVENT_SOURCE_COLUMNS = [
    "type",
    "days_for_shipping_real",
    "days_for_shipment_scheduled",
    "delivery_status",
    "late_delivery_risk",
    *DATE_COLUMNS,
    "order_id",
    "product_card_id",
    "order_item_quantity",
    "order_status",
    "shipping_mode",
    "customer_id",
    *CUSTOMER_ADDRESS,
]


def readable_dates(lines: DataFrame) -> DataFrame:
    """Lines with their order and shipping times parsed (null if unreadable)."""
    return lines.withColumns(
        {
            "_order_ts": dates.export_timestamp(F.col("order_date")),
            "_ship_ts": dates.export_timestamp(F.col("shipping_date")),
        }
    )


def quarantine_order_lines(order_lines: DataFrame) -> DataFrame:
    """Lines whose order or shipping date cannot be read, with the reason."""
    parsed = readable_dates(distinct_lines(order_lines, DATE_COLUMNS))
    reason = (
        F.when(F.col("_order_ts").isNull(), F.lit("bad order_date"))
        .when(F.col("_ship_ts").isNull(), F.lit("bad shipping_date"))
    )
    return parsed.select("pos", reason.alias("reason")).where(F.col("reason").isNotNull())


def reformat_dates(order_lines: DataFrame) -> DataFrame:
    """Export dates rewritten as zero-padded ``yyyy/MM/dd HH:mm`` text."""
    parsed = readable_dates(distinct_lines(order_lines, DATE_COLUMNS))
    return parsed.select(
        "pos",
        dates.event_text(F.col("_order_ts")).alias("order_date"),
        dates.event_text(F.col("_ship_ts")).alias("shipping_date"),
    )


def unix_day(order_lines: DataFrame) -> DataFrame:
    """Day number since 1970-01-01 of each line's order date."""
    parsed = readable_dates(distinct_lines(order_lines, DATE_COLUMNS))
    return parsed.select("pos", dates.day_number(F.col("_order_ts")).alias("order_day"))


def clean_zip(order_lines: DataFrame) -> DataFrame:
    """Customer and order zip codes as text ('' when missing)."""
    lines = distinct_lines(order_lines, ["customer_zipcode", "order_zipcode"])
    return lines.select(
        "pos",
        address.clean_zip(F.col("customer_zipcode")).alias("customer_zip"),
        address.clean_zip(F.col("order_zipcode")).alias("order_zip"),
    )


def state_region(order_lines: DataFrame) -> DataFrame:
    """Region of every distinct customer state code."""
    states = order_lines.select("customer_state").distinct()
    return states.select("customer_state", address.state_region(F.col("customer_state")).alias("region"))


def unique_sites(retailer_sites: DataFrame) -> DataFrame:
    """One retailer per address triple: the smallest id when a triple repeats."""
    return retailer_sites.groupBy("retailer_country", "retailer_state", "retailer_city").agg(
        F.min("retailer_id").alias("retailer_id")
    )


def with_retailer(lines: DataFrame, retailer_sites: DataFrame) -> DataFrame:
    """Lines with ``retailer_id`` of the site at the customer's address.

    Exact text equality on city, state and country (no pattern matching).
    The site table is small per address and is left to the optimizer to
    broadcast when its measured size allows.
    """
    sites = unique_sites(retailer_sites)
    cond = [
        lines.customer_city == sites.retailer_city,
        lines.customer_state == sites.retailer_state,
        lines.customer_country == sites.retailer_country,
    ]
    return lines.join(sites, cond, "left").select(*[lines[c] for c in lines.columns], sites.retailer_id)


def order_retailer(order_lines: DataFrame, retailer_sites: DataFrame) -> DataFrame:
    """Retailer id of each line by its customer's address (null if none)."""
    lines = distinct_lines(order_lines, CUSTOMER_ADDRESS)
    return with_retailer(lines, retailer_sites).select("pos", "retailer_id")


EVENT_COLUMNS = [
    "pos",
    "transaction_type",
    "real_shipping_days",
    "scheduled_shipping_days",
    "delivery_status",
    "late_risk",
    "order_date",
    "order_id",
    "product_id",
    "item_quantity",
    "status",
    "shipping_data",
    "shipping_mode",
    "customer_id",
    "retailer_id",
]


def order_events(order_lines: DataFrame, retailer_sites: DataFrame) -> DataFrame:
    """Valid lines (readable dates, known retailer) as 14-field order events."""
    lines = readable_dates(distinct_lines(order_lines, EVENT_SOURCE_COLUMNS))
    events = with_retailer(lines, retailer_sites).where(
        F.col("_order_ts").isNotNull() & F.col("_ship_ts").isNotNull() & F.col("retailer_id").isNotNull()
    )
    return events.select(
        "pos",
        F.col("type").alias("transaction_type"),
        F.col("days_for_shipping_real").alias("real_shipping_days"),
        F.col("days_for_shipment_scheduled").alias("scheduled_shipping_days"),
        "delivery_status",
        F.col("late_delivery_risk").alias("late_risk"),
        dates.event_text(F.col("_order_ts")).alias("order_date"),
        "order_id",
        F.col("product_card_id").alias("product_id"),
        F.col("order_item_quantity").alias("item_quantity"),
        F.col("order_status").alias("status"),
        dates.event_text(F.col("_ship_ts")).alias("shipping_data"),
        "shipping_mode",
        "customer_id",
        "retailer_id",
        dates.day_number(F.col("_order_ts")).alias("_order_day"),
    )


def first_product_rows(lines: DataFrame) -> DataFrame:
    """Name, category and price of each product from its first line."""
    return keep_first(
        lines.select(
            F.col("product_card_id").alias("product_id"),
            "pos",
            "product_name",
            F.col("category_name").alias("category"),
            "product_price",
        ),
        ["product_id"],
        "pos",
        ["product_name", "category", "product_price"],
    )


# --- SQL statements of the same results (DuckDB dialect), used as test oracles.

DISTINCT_LINES_SQL = """
select * from order_lines
qualify row_number() over (partition by order_item_id order by pos) = 1
"""

_EXPORT_TS = (
    r"case when regexp_full_match(COL, '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})') "
    r"then try_strptime(COL, '%m/%d/%Y %H:%M') end"
)


def export_ts_sql(col: str) -> str:
    """SQL of ``functions.dates.export_timestamp`` for column ``col``."""
    return _EXPORT_TS.replace("COL", col)


PARSED_LINES_SQL = f"""
select *, {export_ts_sql("order_date")} as order_ts, {export_ts_sql("shipping_date")} as ship_ts
from ({DISTINCT_LINES_SQL})
"""

QUARANTINE_ORDER_LINES_SQL = f"""
select pos, case when order_ts is null then 'bad order_date' else 'bad shipping_date' end as reason
from ({PARSED_LINES_SQL})
where order_ts is null or ship_ts is null
"""

REFORMAT_DATES_SQL = f"""
select pos, strftime(order_ts, '%Y/%m/%d %H:%M') as order_date, strftime(ship_ts, '%Y/%m/%d %H:%M') as shipping_date
from ({PARSED_LINES_SQL})
"""

UNIX_DAY_SQL = f"""
select pos, datediff('day', date '1970-01-01', cast(order_ts as date)) as order_day
from ({PARSED_LINES_SQL})
"""


def clean_zip_sql(col: str) -> str:
    return f"coalesce(cast(cast(floor(abs({col})) as bigint) as varchar), '')"


CLEAN_ZIP_SQL = f"""
select pos, {clean_zip_sql("customer_zipcode")} as customer_zip, {clean_zip_sql("order_zipcode")} as order_zip
from ({DISTINCT_LINES_SQL})
"""


def state_region_sql(col: str) -> str:
    branches = " ".join(
        "when {c} in ({codes}) then '{region}'".format(
            c=col, codes=", ".join(f"'{s}'" for s in codes), region=region
        )
        for region, codes in address.STATE_REGIONS.items()
    )
    return f"case {branches} end"


STATE_REGION_SQL = f"""
select customer_state, {state_region_sql("customer_state")} as region
from (select distinct customer_state from order_lines)
"""

ORDER_RETAILER_SQL = f"""
with sites as (
  select retailer_country, retailer_state, retailer_city, min(retailer_id) as retailer_id
  from retailer_sites group by all
)
select l.pos, s.retailer_id
from ({DISTINCT_LINES_SQL}) l
left join sites s
  on l.customer_city = s.retailer_city and l.customer_state = s.retailer_state
 and l.customer_country = s.retailer_country
"""

ORDER_EVENTS_SQL = f"""
with sites as (
  select retailer_country, retailer_state, retailer_city, min(retailer_id) as retailer_id
  from retailer_sites group by all
)
select l.pos, l.type as transaction_type, l.days_for_shipping_real as real_shipping_days,
       l.days_for_shipment_scheduled as scheduled_shipping_days, l.delivery_status,
       l.late_delivery_risk as late_risk, strftime(l.order_ts, '%Y/%m/%d %H:%M') as order_date,
       l.order_id, l.product_card_id as product_id, l.order_item_quantity as item_quantity,
       l.order_status as status, strftime(l.ship_ts, '%Y/%m/%d %H:%M') as shipping_data,
       l.shipping_mode, l.customer_id, s.retailer_id
from ({PARSED_LINES_SQL}) l
join sites s
  on l.customer_city = s.retailer_city and l.customer_state = s.retailer_state
 and l.customer_country = s.retailer_country
where l.order_ts is not null and l.ship_ts is not null
"""
