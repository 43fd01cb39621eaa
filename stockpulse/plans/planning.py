"""Demand of every product at every retailer: how far its forecast misses, and what
the forecast means for the stock left."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.functions import dates
from stockpulse.plans import forecast, inventory
from stockpulse.plans.aggregates import DAILY_AGGREGATES_SQL, KEY_FIELDS

PAIR = inventory.PAIR
HELD_OUT_DAYS = 7
PLANNED_DAYS = 7


def pair_demand(daily: DataFrame) -> DataFrame:
    """Units per product, retailer and real day over every status; days with only unknown
    quantities are missing."""
    rows = forecast.history(daily).where(F.col("ds").isNotNull() & F.col("total_item_quantity").isNotNull())
    return rows.groupBy(*PAIR, "ds").agg(F.sum("total_item_quantity").cast("long").alias("y"))


def _histories(demand: DataFrame) -> DataFrame:
    """One row per series: ``history``, its days as ``day`` numbers with units ``y``, in order.

    A series has one entry per day at most, so a row is bounded by the length of the
    history, however many orders the series has.
    """
    days = F.collect_list(F.struct(F.unix_date("ds").alias("day"), "y"))
    return demand.groupBy(*PAIR).agg(F.sort_array(days).alias("history"))


def _predicted(known: Column, ahead: Column) -> Column:
    """The model's units for the day numbers ``ahead``, from the ``known`` days of the same row.

    Rows reach Python in batches of many series, as most series are short.
    """
    # Ship the model code with the task, so executors need not have this package installed.
    for module in (forecast.__name__, __name__):
        cloudpickle.register_pickle_by_value(sys.modules[module])
    return F.pandas_udf(_predict_each, "array<double>")(known["day"], known["y"], ahead)


def _predict_each(days: pd.Series, units: pd.Series, ahead: pd.Series) -> pd.Series:
    return pd.Series([forecast.predict(*series) for series in zip(days, units, ahead)], dtype=object)


def forecast_backtest(demand: DataFrame) -> DataFrame:
    """Forecast and demand of each series' last seven days, hidden from the model.

    Series with fewer than two days before those never reach the model.
    """
    last_known = F.element_at("history", -1)["day"] - HELD_OUT_DAYS
    split = _histories(demand).select(
        *PAIR,
        F.filter("history", lambda d: d["day"] <= last_known).alias("known"),
        F.filter("history", lambda d: d["day"] > last_known).alias("hidden"),
    )
    tested = split.where(F.size("known") >= 2).withColumn("yhat", _predicted(F.col("known"), F.col("hidden")["day"]))
    days = tested.select(*PAIR, F.size("known").cast("long").alias("train_days"), F.explode(F.arrays_zip("hidden", "yhat")).alias("d"))
    predicted = forecast.whole_units(F.col("d.yhat")).cast("long")
    return days.select(
        *PAIR,
        F.date_from_unix_date("d.hidden.day").alias("ds"),
        "train_days",
        F.col("d.hidden.y").alias("actual"),
        predicted.alias("predicted"),
        F.abs(F.col("d.hidden.y") - predicted).alias("abs_error"),
    )


def forecast_error(backtest: DataFrame) -> DataFrame:
    """One row: the days tested, the mean absolute error over them, the mean demand to
    hold it against, and the mean of predicted less actual units."""
    return backtest.agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("abs_error").alias("mean_abs_error"),
        F.avg("actual").alias("mean_actual"),
        F.avg(F.col("predicted") - F.col("actual")).alias("mean_bias"),
    )


def ordered_by_day(events: DataFrame, product_catalog: DataFrame, retailer_sites: DataFrame) -> DataFrame:
    """Units per pair and day of all valid events, with ``ds`` null where an event counts
    for the stock but not as demand (no status, no real day, or not in both tables)."""
    known = F.lit(True).alias("known")
    rows = events.where("item_quantity is not null and product_id is not null and retailer_id is not null")
    day = F.when(F.greatest(*[F.col(c).isNull() for c in KEY_FIELDS]), None).otherwise(dates.day_key_date(F.substring("order_date", 1, 10)))
    summed = rows.groupBy(*PAIR, day.alias("ds")).agg(F.sum("item_quantity").alias("units"))
    listed = summed.join(product_catalog.select("product_id", known), "product_id", "left").withColumnRenamed("known", "known_product")
    listed = listed.join(retailer_sites.select("retailer_id", known), "retailer_id", "left")
    return listed.select(*PAIR, F.when(F.col("known_product") & F.col("known"), F.col("ds")).alias("ds"), "units")


def _next_week(demand: DataFrame) -> DataFrame:
    """Whole units forecast for the days after each series' last one, for series of two days or more."""
    last = F.element_at("history", -1)["day"]
    ahead = F.sequence(last + 1, last + PLANNED_DAYS)
    series = _histories(demand).where(F.size("history") >= 2).withColumn("yhat", _predicted(F.col("history"), ahead))
    units = F.aggregate("yhat", F.lit(0.0), lambda total, y: total + F.floor(F.greatest(y, F.lit(0.0))))
    return series.select(*PAIR, units.cast("long").alias("forecast_units"))


def stock_plan(by_day: DataFrame, stock_snapshot: DataFrame) -> DataFrame:
    """Stock left after all orders, next week's forecast demand, and what must be reordered.

    Both come from ``ordered_by_day``, so the topic is read once. Only pairs in stock are fitted.
    """
    stock = inventory.apply_ordered(stock_snapshot, by_day.groupBy(*PAIR).agg(F.sum("units").alias("ordered")))
    stocked = by_day.where("ds is not null").join(stock_snapshot.select(*PAIR), PAIR, "left_semi")
    demand = stocked.groupBy(*PAIR, "ds").agg(F.sum("units").alias("y"))
    ahead = _next_week(demand)
    left = F.greatest(F.col("quantity_on_hand") - F.coalesce("forecast_units", F.lit(0)), F.lit(0))
    projected = F.when(F.col("forecast_units").isNull(), F.col("quantity_on_hand")).otherwise(left).cast("long")
    planned = stock.join(ahead, PAIR, "left").withColumn("projected_quantity", projected)
    return planned.select(
        *stock.columns, "forecast_units", "projected_quantity", (F.col("projected_quantity") <= F.col("reorder_level")).alias("needs_reorder")
    )


#: The part of the backtest that does not depend on the model.
BACKTEST_DAYS_SQL = f"""
with demand as (
  select product_id, retailer_id, cast(try_strptime(ds, '%Y/%m/%d') as date) as ds, cast(sum(total_item_quantity) as bigint) as actual
  from ({DAILY_AGGREGATES_SQL})
  where try_strptime(ds, '%Y/%m/%d') is not null group by all having sum(total_item_quantity) is not null
),
split as (select *, ds > max(ds) over (partition by product_id, retailer_id) - 7 as held_out from demand),
days as (select *, count(*) filter (not held_out) over (partition by product_id, retailer_id) as train_days from split)
select product_id, retailer_id, ds, train_days, actual from days where held_out and train_days >= 2
"""
