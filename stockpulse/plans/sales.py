"""Monthly sales of every product and every retailer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions import dates
from stockpulse.plans.aggregates import DAILY_AGGREGATES_SQL

ENTITY = ["entity_type", "entity_id"]


def monthly_sales(daily: DataFrame, product_catalog: DataFrame) -> DataFrame:
    """Units and sales per calendar month and product, and per month and retailer.

    Every aggregate row counts once for its product and once for its retailer. Both are
    summed in one aggregation with a map-side partial step, and sales as decimals, so
    that the two kinds add up to exactly the same. Rows whose day is no real day are left out.
    """
    priced = daily.join(product_catalog.select("product_id", "product_price"), "product_id")
    entities = F.array(
        *[F.struct(F.lit(kind).alias("entity_type"), F.col(key).alias("entity_id")) for kind, key in (("product", "product_id"), ("retailer", "retailer_id"))]
    )
    month = F.trunc(dates.day_key_date(F.col("ds")), "month")
    rows = priced.select(month.alias("month"), "total_item_quantity", "product_price", F.inline(entities)).where("month is not null")
    sales = F.sum(F.col("total_item_quantity") * F.col("product_price"))
    return rows.groupBy("month", *ENTITY).agg(
        F.coalesce(F.sum("total_item_quantity"), F.lit(0)).cast("long").alias("units"),
        F.coalesce(sales, F.lit(0)).alias("gross_sales"),
    )


def sales_trends(monthly: DataFrame, product_catalog: DataFrame, retailer_sites: DataFrame) -> DataFrame:
    """``monthly_sales`` with names, the sales of the calendar month before and the share
    of the month's total.

    The month before is looked up within each entity's own months; a month without sales
    rows gives null. Totals are one row per month, joined back, so no task gets all
    entities of a month.
    """
    names = product_catalog.select(F.lit("product").alias("entity_type"), F.col("product_id").alias("entity_id"), F.col("product_name").alias("entity_name"))
    names = names.unionByName(retailer_sites.select(F.lit("retailer").alias("entity_type"), F.col("retailer_id").alias("entity_id"), F.col("retailer_name").alias("entity_name")))
    totals = monthly.groupBy("month", "entity_type").agg(F.sum("gross_sales").alias("total"))
    months = Window.partitionBy(*ENTITY).orderBy("month")
    follows = F.lag("month").over(months) == F.add_months("month", -1)
    with_previous = monthly.withColumn("previous", F.when(follows, F.lag("gross_sales").over(months)))
    joined = with_previous.join(totals, ["month", "entity_type"]).join(names, ENTITY, "left")
    return joined.select(
        "month",
        *ENTITY,
        "entity_name",
        "units",
        F.col("gross_sales").cast("double").alias("gross_sales"),
        F.col("previous").cast("double").alias("previous_gross_sales"),
        F.when(F.col("total") != 0, F.col("gross_sales").cast("double") / F.col("total").cast("double")).alias("sales_share"),
    )


SALES_TRENDS_SQL = f"""
with rows as (
  select cast(date_trunc('month', try_strptime(ds, '%Y/%m/%d')) as date) as month, product_id, retailer_id,
         total_item_quantity as units, total_item_quantity * product_price as sales
  from ({DAILY_AGGREGATES_SQL}) join product_catalog using (product_id)
),
monthly as (
  select month, 'product' as entity_type, product_id as entity_id, product_name as entity_name, sum(units) as units, sum(sales) as sales
  from rows join product_catalog using (product_id) where month is not null group by all
  union all
  select month, 'retailer', retailer_id, retailer_name, sum(units), sum(sales)
  from rows join retailer_sites using (retailer_id) where month is not null group by all
)
select m.month, m.entity_type, m.entity_id, m.entity_name, cast(coalesce(m.units, 0) as bigint) as units,
       cast(coalesce(m.sales, 0) as double) as gross_sales,
       case when p.month is not null then cast(coalesce(p.sales, 0) as double) end as previous_gross_sales,
       coalesce(m.sales, 0) / nullif(sum(m.sales) over (partition by m.month, m.entity_type), 0) as sales_share
from monthly m
left join monthly p on p.entity_type = m.entity_type and p.entity_id = m.entity_id and p.month = m.month - interval 1 month
"""
