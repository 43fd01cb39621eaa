"""The daily aggregate table: per day, product, retailer and order status.

The same functions run on a bounded read of the topic and on the stream; the
streaming job only adds the upsert sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.plans.topic import DECODE_ORDERS_SQL, DECODED_SQL, POSITION, decoded

GROUP = ["ds", "product_id", "retailer_id", "order_status"]
MEASURES = {
    "avg_real_shipping_days": "real_shipping_days",
    "avg_scheduled_shipping_days": "scheduled_shipping_days",
    "avg_late_risk": "late_risk",
}


def classify_events(events: DataFrame, product_catalog: DataFrame, retailer_sites: DataFrame) -> DataFrame:
    """Events with ``reject`` = why they cannot be counted (null when fine).

    Unknown products and retailers are found with left joins against the
    catalogue and site ids (each unique in its table, so no event repeats);
    the optimizer measures both before choosing a broadcast.
    """
    products = product_catalog.select("product_id", F.lit(True).alias("_known_product"))
    retailers = retailer_sites.select("retailer_id", F.lit(True).alias("_known_retailer"))
    ev = events.join(products, "product_id", "left").join(retailers, "retailer_id", "left")
    reject = (
        F.when(F.col("product_id").isNull(), "missing product_id")
        .when(F.col("retailer_id").isNull(), "missing retailer_id")
        .when(F.col("status").isNull(), "missing status")
        .when(F.col("order_date").isNull(), "missing order_date")
        .when(F.col("_known_product").isNull(), "unknown product")
        .when(F.col("_known_retailer").isNull(), "unknown retailer")
    )
    return ev.withColumn("reject", reject).drop("_known_product", "_known_retailer")


#: Event fields without which an event cannot be counted.
KEY_FIELDS = ("product_id", "retailer_id", "status", "order_date")
#: Event fields that the daily aggregates need.
COUNTED = (*KEY_FIELDS, "real_shipping_days", "scheduled_shipping_days", "late_risk", "item_quantity")


def known_events(events: DataFrame, product_catalog: DataFrame, retailer_sites: DataFrame) -> DataFrame:
    """Events that count: none of the four key fields missing, product and retailer known."""
    named = events.dropna(subset=KEY_FIELDS)
    return named.join(product_catalog, "product_id", "left_semi").join(retailer_sites, "retailer_id", "left_semi")


def by_day(known: DataFrame) -> DataFrame:
    """The fields that the daily aggregates need, with the day key ``ds``."""
    return known.select(
        F.substring("order_date", 1, 10).alias("ds"),
        "product_id",
        "retailer_id",
        F.col("status").alias("order_status"),
        "real_shipping_days",
        "scheduled_shipping_days",
        "late_risk",
        "item_quantity",
    )


def countable_events(events: DataFrame, product_catalog: DataFrame, retailer_sites: DataFrame) -> DataFrame:
    """Events that count in the daily aggregates, with the day key ``ds``."""
    return by_day(known_events(events, product_catalog, retailer_sites))


def hourly_kpis(known: DataFrame, product_catalog: DataFrame) -> DataFrame:
    """Orders, units, gross sales and delivery means per clock hour of arrival.

    Sales are added up as decimals, so they do not depend on the order of the events.
    """
    priced = known.join(product_catalog.select("product_id", "product_price"), "product_id")
    return priced.groupBy(F.date_trunc("hour", "arrival_ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.coalesce(F.sum("item_quantity"), F.lit(0)).cast("long").alias("total_units"),
        F.coalesce(F.sum(F.col("item_quantity") * F.col("product_price")).cast("double"), F.lit(0.0)).alias("total_gross_sales"),
        F.avg("real_shipping_days").alias("avg_shipping_days"),
        F.avg("late_risk").alias("avg_late_risk"),
    )


def topic_audit(messages: DataFrame, product_catalog: DataFrame, retailer_sites: DataFrame) -> DataFrame:
    """Records and units of the topic per partition and outcome; every record has one.

    All but one of the copies of a record are ``redelivered``. The one left is ``counted``
    in the daily aggregates, or named after the first reason why it is not. Copies are
    counted while the records are made distinct, so the topic is read and shuffled once,
    and without its texts.
    """
    read = decoded(messages).select(
        *POSITION, F.col("msg_value").isNull().alias("no_value"), "is_valid", *KEY_FIELDS, "item_quantity"
    )
    once = read.groupBy(*read.columns).agg(F.count(F.lit(1)).alias("copies"))
    reason = classify_events(once, product_catalog, retailer_sites).withColumn(
        "outcome",
        F.when(F.col("no_value"), "null value")
        .when(~F.col("is_valid"), "malformed json")
        .when(F.col("reject").startswith("missing"), "missing field")
        .otherwise(F.coalesce("reject", F.lit("counted"))),
    )
    each = F.array(
        F.struct("outcome", F.lit(1).cast("long").alias("n")),
        F.struct(F.lit("redelivered").alias("outcome"), (F.col("copies") - 1).alias("n")),
    )
    rows = reason.select("topic_partition", "item_quantity", F.inline(each)).where("n > 0")
    return rows.groupBy("topic_partition", "outcome").agg(
        F.sum("n").alias("records"), F.coalesce(F.sum(F.col("item_quantity") * F.col("n")), F.lit(0)).cast("long").alias("units")
    )


def daily_aggregates(countable: DataFrame) -> DataFrame:
    """Means of the three shipping measures and summed units per group."""
    return countable.groupBy(*GROUP).agg(
        *[F.avg(src).alias(dst) for dst, src in MEASURES.items()],
        F.sum("item_quantity").cast("int").alias("total_item_quantity"),
    )


def daily_aggregates_int_avg(countable: DataFrame) -> DataFrame:
    """As ``daily_aggregates`` with means truncated toward zero (integer
    division of the sum by the count), as an integer-average engine gives."""
    return countable.groupBy(*GROUP).agg(
        *[
            F.expr(f"cast(sum({src}) div count({src}) as double)").alias(dst)
            for dst, src in MEASURES.items()
        ],
        F.sum("item_quantity").cast("int").alias("total_item_quantity"),
    )


COUNTABLE_EVENTS_SQL = f"""
select substring(order_date, 1, 10) as ds, product_id, retailer_id, status as order_status,
       real_shipping_days, scheduled_shipping_days, late_risk, item_quantity
from ({DECODE_ORDERS_SQL})
where product_id is not null and retailer_id is not null and status is not null and order_date is not null
  and product_id in (select product_id from product_catalog)
  and retailer_id in (select retailer_id from retailer_sites)
"""

DAILY_AGGREGATES_SQL = f"""
select ds, product_id, retailer_id, order_status,
       avg(real_shipping_days) as avg_real_shipping_days,
       avg(scheduled_shipping_days) as avg_scheduled_shipping_days,
       avg(late_risk) as avg_late_risk,
       cast(sum(item_quantity) as int) as total_item_quantity
from ({COUNTABLE_EVENTS_SQL})
group by all
"""

DAILY_AGGREGATES_INT_AVG_SQL = f"""
select ds, product_id, retailer_id, order_status,
       cast(trunc(sum(real_shipping_days) / count(real_shipping_days)) as double) as avg_real_shipping_days,
       cast(trunc(sum(scheduled_shipping_days) / count(scheduled_shipping_days)) as double) as avg_scheduled_shipping_days,
       cast(trunc(sum(late_risk) / count(late_risk)) as double) as avg_late_risk,
       cast(sum(item_quantity) as int) as total_item_quantity
from ({COUNTABLE_EVENTS_SQL})
group by all
"""

HOURLY_KPIS_SQL = f"""
select date_trunc('hour', arrival_ts) as hour_start, count(*) as total_orders,
       cast(coalesce(sum(item_quantity), 0) as bigint) as total_units,
       coalesce(cast(sum(item_quantity * product_price) as double), 0) as total_gross_sales,
       avg(real_shipping_days) as avg_shipping_days, avg(late_risk) as avg_late_risk
from ({DECODE_ORDERS_SQL}) join product_catalog using (product_id)
where status is not null and order_date is not null and retailer_id in (select retailer_id from retailer_sites)
group by 1
"""

TOPIC_AUDIT_SQL = f"""
with once as (
  select *, case when msg_value is null then 'null value' when not is_valid then 'malformed json'
                 when product_id is null or retailer_id is null or status is null or order_date is null then 'missing field'
                 when product_id not in (select product_id from product_catalog) then 'unknown product'
                 when retailer_id not in (select retailer_id from retailer_sites) then 'unknown retailer'
                 else 'counted' end as outcome
  from ({DECODED_SQL})
),
copies as (select topic_partition, msg_offset, count(*) - 1 as n from order_messages group by all having count(*) > 1)
select topic_partition, outcome, count(*) as records, cast(coalesce(sum(item_quantity), 0) as bigint) as units
from once group by all
union all
select topic_partition, 'redelivered', cast(sum(n) as bigint), cast(coalesce(sum(n * item_quantity), 0) as bigint)
from copies join once using (topic_partition, msg_offset) group by topic_partition
"""
