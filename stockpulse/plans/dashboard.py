"""Dashboard queries over the enriched daily aggregates (the order view), and
the delivery performance per region over the counted order events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.functions import dates
from stockpulse.plans.aggregates import COUNTABLE_EVENTS_SQL, DAILY_AGGREGATES_SQL
from stockpulse.plans.inventory import INVENTORY_BALANCE_SQL
from stockpulse.operators.ranges import explode_days
from stockpulse.operators.topk import top_k

VIEW_KEY = ["order_date", "product_id", "retailer_id", "delivery_status"]

# Days back from the end date for each preset; any other text means 30.
PRESET_DAYS = {"Previous Week": 7, "Previous 15 Days": 15, "Previous Month": 30, "Previous Year": 365}
DEFAULT_PRESET_DAYS = 30
# Range ends used when a request or the data gives none.
EARLIEST_DAY = "2015-01-01"
LATEST_DAY = "2025-01-30"


def sales_view(daily: DataFrame, retailer_sites: DataFrame, product_catalog: DataFrame) -> DataFrame:
    """Daily aggregate rows with retailer and product attached.

    Left joins keep every aggregate row; each right side is unique on its
    join key (the key of its table), so no row repeats.
    """
    retailers = retailer_sites.select("retailer_id", "retailer_name")
    products = product_catalog.select("product_id", "product_name", "category", "product_price")
    view = daily.join(retailers, "retailer_id", "left").join(products, "product_id", "left")
    return view.select(
        dates.day_key_date(F.col("ds")).alias("order_date"),
        "product_id",
        "retailer_id",
        F.col("order_status").alias("delivery_status"),
        F.col("avg_real_shipping_days").alias("real_shipping_days"),
        F.col("avg_scheduled_shipping_days").alias("scheduled_shipping_days"),
        F.col("avg_late_risk").alias("late_risk"),
        F.col("total_item_quantity").alias("item_quantity"),
        "retailer_name",
        "product_name",
        "category",
        "product_price",
        (F.col("total_item_quantity") * F.col("product_price")).cast("double").alias("gross_sales"),
    )


def order_view(
    daily: DataFrame, retailer_sites: DataFrame, product_catalog: DataFrame, inventory: DataFrame
) -> DataFrame:
    """The sales view with the current stock of each product and retailer."""
    view = sales_view(daily, retailer_sites, product_catalog)
    joined = view.join(inventory, ["product_id", "retailer_id"], "left")
    return joined.select(*view.columns, "quantity_on_hand", "reorder_level")


RECENT_COLUMNS = [
    "order_date",
    "product_id",
    "retailer_id",
    "delivery_status",
    "real_shipping_days",
    "late_risk",
    "item_quantity",
    "retailer_name",
    "product_name",
    "gross_sales",
]


def recent_days(rows: DataFrame, day: Column) -> DataFrame:
    """Rows of the 31 calendar days ending on the latest day present.

    The latest day is a scalar subquery over that one column.
    """
    latest = rows.select(F.max(day)).scalar()
    return rows.where(day.between(F.date_sub(latest, 30), latest))


def recent_window(view: DataFrame) -> DataFrame:
    """What the dashboard's first page shows of the sales view's latest 31 days."""
    return recent_days(view, F.col("order_date")).select(*RECENT_COLUMNS)


def kpis(rows: DataFrame) -> DataFrame:
    """Mean shipping days, total gross sales and the number of aggregate rows."""
    return rows.agg(
        F.avg("real_shipping_days").alias("avg_shipping_days"),
        F.coalesce(F.sum("gross_sales"), F.lit(0.0)).alias("total_gross_sales"),
        F.count(F.lit(1)).alias("total_orders"),
    )


def kpi_tiles(kpi_row: DataFrame) -> DataFrame:
    """The KPIs as the dashboard shows them: shipping days to 2 decimals,
    gross sales in millions to 2 decimals, the row count."""
    return kpi_row.select(
        F.round("avg_shipping_days", 2).alias("avg_shipping_days"),
        F.round(F.col("total_gross_sales") / 1e6, 2).alias("total_gross_sales_millions"),
        "total_orders",
    )


def status_counts(rows: DataFrame) -> DataFrame:
    """Rows per non-null status."""
    return rows.where(F.col("delivery_status").isNotNull()).groupBy("delivery_status").agg(
        F.count(F.lit(1)).alias("n")
    )


def _top_by(rows: DataFrame, name: str, k: int = 10) -> DataFrame:
    sums = (
        rows.where(F.col(name).isNotNull())
        .groupBy(name)
        .agg(F.coalesce(F.sum("item_quantity"), F.lit(0)).cast("long").alias("item_quantity"))
    )
    return top_k(sums, k, F.col("item_quantity").desc(), F.col(name).asc())


def top_retailers(rows: DataFrame, k: int = 10) -> DataFrame:
    """The k retailer names with the most units; ties by name."""
    return _top_by(rows, "retailer_name", k)


def top_products(rows: DataFrame, k: int = 10) -> DataFrame:
    """The k product names with the most units; ties by name."""
    return _top_by(rows, "product_name", k)


def preset_range(view_requests: DataFrame) -> DataFrame:
    """Inclusive start and end date of each request's preset."""
    days = F.lit(DEFAULT_PRESET_DAYS)
    for text, n in reversed(PRESET_DAYS.items()):
        days = F.when(F.col("preset") == text, F.lit(n)).otherwise(days)
    end = F.coalesce(F.col("end_date"), F.lit(LATEST_DAY).cast("date"))
    start = F.greatest(F.date_sub(end, days), F.lit(EARLIEST_DAY).cast("date"))
    return view_requests.select("request_id", start.alias("start_date"), end.alias("end_date"))


PRESET_RANGE_SQL = """
select request_id,
       greatest(coalesce(end_date, date '2025-01-30') - cast(case preset
           when 'Previous Week' then 7 when 'Previous 15 Days' then 15
           when 'Previous Month' then 30 when 'Previous Year' then 365 else 30 end as integer),
         date '2015-01-01') as start_date,
       coalesce(end_date, date '2025-01-30') as end_date
from view_requests
"""


def rows_in_ranges(ranges: DataFrame, view: DataFrame) -> DataFrame:
    """Each range's view rows, joined on the day (see ``explode_days``)."""
    days = explode_days(ranges, "start_date", "end_date", "order_date")
    return days.join(view, "order_date")


def date_range(view_requests: DataFrame, view: DataFrame) -> DataFrame:
    """View rows inside each request's resolved date range."""
    rows = rows_in_ranges(preset_range(view_requests), view)
    return rows.select("request_id", *VIEW_KEY, "item_quantity", "gross_sales")


def dashboard_view(view_requests: DataFrame, view: DataFrame) -> DataFrame:
    """Per request, its date range and the three KPIs over the rows in it."""
    ranges = preset_range(view_requests)
    # one row per day before the requests are joined, however many cover the day
    daily = view.groupBy("order_date").agg(
        F.sum("real_shipping_days").alias("_days"),
        F.count("real_shipping_days").alias("_known"),
        F.sum("gross_sales").alias("_sales"),
        F.count(F.lit(1)).alias("_rows"),
    )
    per_request = rows_in_ranges(ranges, daily).groupBy("request_id").agg(
        F.try_divide(F.sum("_days"), F.sum("_known")).alias("avg_shipping_days"),
        F.sum("_sales").alias("_sales"),
        F.sum("_rows").alias("_rows"),
    )
    joined = ranges.join(per_request, "request_id", "left")
    return joined.select(
        "request_id",
        "start_date",
        "end_date",
        "avg_shipping_days",
        F.coalesce("_sales", F.lit(0.0)).alias("total_gross_sales"),
        F.coalesce("_rows", F.lit(0).cast("long")).alias("total_orders"),
    )


def date_bounds(view: DataFrame) -> DataFrame:
    """Earliest and latest day of the view, with fixed fallbacks when empty."""
    return view.agg(
        F.coalesce(F.min("order_date"), F.lit(EARLIEST_DAY).cast("date")).alias("min_date"),
        F.coalesce(F.max("order_date"), F.lit(LATEST_DAY).cast("date")).alias("max_date"),
    )


def late_penalty(rows: DataFrame, seed: int | None = None) -> DataFrame:
    """Late risk times a uniform factor in [1, 5), drawn per row."""
    factor = F.lit(1.0) + F.lit(4.0) * F.rand(seed)
    return rows.select(*VIEW_KEY, "late_risk", (F.col("late_risk") * factor).alias("late_penalty"))


# --- SQL statements of the same results (DuckDB dialect), used as test oracles.

def delivery_by_state(countable: DataFrame, retailer_sites: DataFrame) -> DataFrame:
    """Delivery performance per retailer country and state over every
    counted order event: events, mean real and scheduled shipping days, the
    share flagged as late risk, the number shipped later than scheduled, and
    units.

    Sums and counts are first combined per retailer (partial aggregation on
    each mapper, so a retailer or state holding a large share of the events
    is reduced before any shuffle); the small per-retailer table is then
    joined to its site and rolled up to the state. Means are exact: they
    divide summed values by summed counts, never average the averages.
    """
    measures = ["real_shipping_days", "scheduled_shipping_days", "late_risk"]
    per_retailer = countable.groupBy("retailer_id").agg(
        F.count(F.lit(1)).alias("_events"),
        *[F.sum(c).alias(f"_sum_{c}") for c in measures],
        *[F.count(c).alias(f"_n_{c}") for c in measures],
        F.count_if(F.col("real_shipping_days") > F.col("scheduled_shipping_days")).alias("_delayed"),
        F.sum("item_quantity").alias("_units"),
    )
    sites = retailer_sites.select("retailer_id", "retailer_country", "retailer_state")
    per_state = per_retailer.join(sites, "retailer_id").groupBy("retailer_country", "retailer_state")

    def mean(c: str):
        return F.try_divide(F.sum(f"_sum_{c}").cast("double"), F.sum(f"_n_{c}"))

    return per_state.agg(
        F.sum("_events").alias("events"),
        mean("real_shipping_days").alias("avg_real_shipping_days"),
        mean("scheduled_shipping_days").alias("avg_scheduled_shipping_days"),
        mean("late_risk").alias("late_share"),
        F.sum("_delayed").alias("delayed"),
        F.sum("_units").alias("total_item_quantity"),
    )


ORDER_VIEW_SQL = f"""
with daily as ({DAILY_AGGREGATES_SQL}),
inv as ({INVENTORY_BALANCE_SQL})
select cast(strptime(d.ds, '%Y/%m/%d') as date) as order_date, d.product_id, d.retailer_id,
       d.order_status as delivery_status, d.avg_real_shipping_days as real_shipping_days,
       d.avg_scheduled_shipping_days as scheduled_shipping_days, d.avg_late_risk as late_risk,
       d.total_item_quantity as item_quantity, r.retailer_name, p.product_name, p.category, p.product_price,
       cast(d.total_item_quantity * p.product_price as double) as gross_sales,
       i.quantity_on_hand, i.reorder_level
from daily d
left join retailer_sites r using (retailer_id)
left join product_catalog p using (product_id)
left join inv i using (product_id, retailer_id)
"""

RECENT_WINDOW_SQL = f"""
with v as ({ORDER_VIEW_SQL})
select order_date, product_id, retailer_id, delivery_status, real_shipping_days, late_risk, item_quantity,
       retailer_name, product_name, gross_sales
from v
where order_date between (select max(order_date) from v) - 30 and (select max(order_date) from v)
"""

KPIS_SQL = f"""
select avg(real_shipping_days) as avg_shipping_days, coalesce(sum(gross_sales), 0.0) as total_gross_sales,
       count(*) as total_orders
from ({RECENT_WINDOW_SQL})
"""

STATUS_COUNTS_SQL = f"""
select delivery_status, count(*) as n from ({RECENT_WINDOW_SQL})
where delivery_status is not null group by delivery_status
"""


def _top_sql(name: str) -> str:
    return f"""
with s as (
  select {name}, cast(coalesce(sum(item_quantity), 0) as bigint) as item_quantity
  from ({RECENT_WINDOW_SQL}) where {name} is not null group by {name}
)
select cast(row_number() over (order by item_quantity desc, {name}) as int) as rank,
       {name}, item_quantity
from s order by rank limit 10
"""


TOP_RETAILERS_SQL = _top_sql("retailer_name")
TOP_PRODUCTS_SQL = _top_sql("product_name")

DATE_RANGE_SQL = f"""
select r.request_id, v.order_date, v.product_id, v.retailer_id, v.delivery_status, v.item_quantity, v.gross_sales
from ({PRESET_RANGE_SQL}) r join ({ORDER_VIEW_SQL}) v
  on v.order_date between r.start_date and r.end_date
"""

DATE_BOUNDS_SQL = f"""
select coalesce(min(order_date), date '2015-01-01') as min_date, coalesce(max(order_date), date '2025-01-30') as max_date
from ({ORDER_VIEW_SQL})
"""

DASHBOARD_VIEW_SQL = f"""
select r.request_id, r.start_date, r.end_date, avg(v.real_shipping_days) as avg_shipping_days,
       coalesce(sum(v.gross_sales), 0.0) as total_gross_sales, count(v.order_date) as total_orders
from ({PRESET_RANGE_SQL}) r left join ({ORDER_VIEW_SQL}) v
  on v.order_date between r.start_date and r.end_date
group by r.request_id, r.start_date, r.end_date
"""

DELIVERY_BY_STATE_SQL = f"""
select r.retailer_country, r.retailer_state, count(*) as events,
       avg(e.real_shipping_days) as avg_real_shipping_days,
       avg(e.scheduled_shipping_days) as avg_scheduled_shipping_days,
       avg(e.late_risk) as late_share,
       count(*) filter (where e.real_shipping_days > e.scheduled_shipping_days) as delayed,
       sum(e.item_quantity) as total_item_quantity
from ({COUNTABLE_EVENTS_SQL}) e join retailer_sites r using (retailer_id)
group by r.retailer_country, r.retailer_state
"""
