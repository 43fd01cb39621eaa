"""Demand forecast per (request, product, retailer) series.

All requests are answered in one distributed job: the history slice is cut
with equi-joins on the series asked for, daily demand is a grouped sum, the
linear trend comes from ``regr_slope``/``regr_intercept`` aggregates, and the
seasonal model is fitted per series inside ``applyInPandas`` (one small
least-squares solve per series, grouped by the shuffle).
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.functions import dates
from stockpulse.plans.aggregates import DAILY_AGGREGATES_SQL

SERIES = ["request_id", "product_id", "retailer_id"]
DEFAULT_DURATION = 7
# Seasonality of the demand model: period in days and number of Fourier pairs.
SEASON_PERIOD = 30.5
SEASON_ORDER = 5


def _missing_text(c: str):
    return F.col(c).isNull() | (F.length(F.col(c)) == 0)


def _missing_list(c: str):
    return F.col(c).isNull() | (F.size(F.col(c)) == 0)


def validate_forecast_requests(requests: DataFrame) -> DataFrame:
    """Each request with its first failing check (null when valid)."""
    start = dates.request_date(F.col("start_date"))
    end = dates.request_date(F.col("end_date"))
    reason = (
        F.when(_missing_list("product_ids"), "missing product_ids")
        .when(_missing_list("retailer_ids"), "missing retailer_ids")
        .when(_missing_text("start_date"), "missing start_date")
        .when(_missing_text("end_date"), "missing end_date")
        .when(start.isNull() | end.isNull(), "bad date")
    )
    return requests.select(
        "request_id",
        reason.isNull().alias("is_valid"),
        reason.alias("reason"),
        start.alias("start_date"),
        end.alias("end_date"),
        F.coalesce(F.col("forecast_duration"), F.lit(DEFAULT_DURATION)).alias("forecast_duration"),
    )


def history(daily: DataFrame) -> DataFrame:
    """The daily aggregate table with its day key read as a date."""
    return daily.withColumn("ds", dates.day_key_date(F.col("ds")))


HISTORY_COLUMNS = [
    "ds",
    "product_id",
    "retailer_id",
    "order_status",
    "avg_real_shipping_days",
    "avg_scheduled_shipping_days",
    "avg_late_risk",
    "total_item_quantity",
]


def history_slice(requests: DataFrame, daily: DataFrame) -> DataFrame:
    """History rows of each valid request's products, retailers and dates.

    The series that a request asks for are found first, then their rows in one join on
    product and retailer. For each product of a request, either the request's retailers
    are listed or those that sold the product, whichever are fewer, so neither a product
    in many orders nor a request for everything multiplies rows. ``daily`` is read three
    times. The history is sorted for its joins, as it may be too large to broadcast.
    """
    valid = validate_forecast_requests(requests).where("is_valid")
    lists = requests.select("request_id", "product_ids", "retailer_ids").join(
        valid.select("request_id", "start_date", "end_date"), "request_id"
    )
    retailers = lists.select("request_id", F.explode("retailer_ids").alias("retailer_id")).distinct()
    sold = daily.select("product_id", "retailer_id").distinct()
    sellers = sold.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_sellers"))
    products = lists.select(
        "request_id",
        "start_date",
        "end_date",
        F.size("retailer_ids").alias("n_listed"),
        F.explode(F.array_distinct("product_ids")).alias("product_id"),
    ).join(sellers, "product_id")
    wanted = ["request_id", "product_id", "retailer_id", "start_date", "end_date"]
    by_list = products.where("n_listed <= n_sellers").join(retailers, "request_id").select(*wanted)
    by_sales = (
        products.where("n_listed > n_sellers")
        .join(sold.hint("merge"), "product_id")
        .join(retailers, ["request_id", "retailer_id"], "left_semi")
        .select(*wanted)
    )
    rows = history(daily).join(by_list.union(by_sales).hint("merge"), ["product_id", "retailer_id"])
    return rows.where("ds between start_date and end_date").select("request_id", *HISTORY_COLUMNS)


def history_joined(history_rows: DataFrame, product_catalog: DataFrame, retailer_sites: DataFrame) -> DataFrame:
    """The slice with product and retailer attributes (null where unknown)."""
    products = product_catalog
    retailers = retailer_sites
    return (
        history_rows.select("request_id", "ds", "product_id", "retailer_id", "order_status", "total_item_quantity")
        .join(products, "product_id", "left")
        .join(retailers, "retailer_id", "left")
        .select(
            "request_id",
            "ds",
            "product_id",
            "retailer_id",
            "order_status",
            "total_item_quantity",
            "product_name",
            "category",
            "product_price",
            "retailer_name",
            "retailer_country",
            "retailer_state",
            "retailer_city",
        )
    )


def series_keys(history_rows: DataFrame) -> DataFrame:
    """Series present in each request's slice with their row counts."""
    return history_rows.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("n_rows"))


def demand_series(history_rows: DataFrame) -> DataFrame:
    """Daily units per series over every status (canceled included)."""
    return history_rows.groupBy(*SERIES, "ds").agg(F.sum("total_item_quantity").cast("long").alias("y"))


def eligible_series(demand: DataFrame) -> DataFrame:
    """Series with at least two distinct days, with their first and last day."""
    stats = demand.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n_days"), F.min("ds").alias("first_day"), F.max("ds").alias("last_day")
    )
    return stats.where(F.col("n_days") >= 2)


def forecast_horizon(eligible: DataFrame, requests: DataFrame) -> DataFrame:
    """The requested number of days after each eligible series' last day."""
    durations = validate_forecast_requests(requests).select("request_id", "forecast_duration")
    steps = F.when(
        F.col("forecast_duration") >= 1, F.sequence(F.lit(1), F.col("forecast_duration"))
    ).otherwise(F.array().cast("array<int>"))
    horizon = eligible.join(durations, "request_id").select(*SERIES, "last_day", F.explode(steps).alias("step"))
    return horizon.select(*SERIES, F.date_add("last_day", F.col("step")).alias("ds"), "step")


def whole_units(yhat):
    return F.when(yhat < 0, F.lit(0)).otherwise(F.floor(yhat)).cast("int")


def forecast_trend(demand: DataFrame, eligible: DataFrame, horizon: DataFrame) -> DataFrame:
    """Least-squares line of daily units on day number, over the horizon."""
    day = F.unix_date("ds").cast("double")
    fits = (
        demand.join(eligible.select(*SERIES), SERIES, "left_semi")
        .where(F.col("y").isNotNull())
        .groupBy(*SERIES)
        .agg(
            F.regr_slope(F.col("y").cast("double"), day).alias("b"),
            F.regr_intercept(F.col("y").cast("double"), day).alias("a"),
            F.regr_count(F.col("y").cast("double"), day).alias("n"),
        )
        .where(F.col("n") >= 2)
    )
    yhat = F.col("a") + F.col("b") * F.unix_date("ds").cast("double")
    out = horizon.join(fits, SERIES).select("request_id", "ds", "product_id", "retailer_id", yhat.alias("yhat"))
    return out.withColumn("item_quantity", whole_units(F.col("yhat")))


# Trend changepoints: at most this many, spread evenly over the observed
# days in the first CHANGEPOINT_RANGE of the history.
MAX_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8


def _changepoints(t_obs: np.ndarray) -> np.ndarray:
    """Scaled times where the trend may bend (none for very short series)."""
    hist = int(np.floor(len(t_obs) * CHANGEPOINT_RANGE))
    n = min(MAX_CHANGEPOINTS, hist - 1)
    if n < 1:
        return np.empty(0)
    idx = np.linspace(0, hist - 1, n + 1).round().astype(int)[1:]
    return np.sort(t_obs)[idx]


def _design(day: np.ndarray, first: float, span: float, changes: np.ndarray) -> np.ndarray:
    """Intercept, scaled trend, trend bends and the Fourier terms of the season."""
    t = (day - first) / span
    cols = [np.ones_like(day), t]
    cols += [np.maximum(t - c, 0.0) for c in changes]
    for k in range(1, SEASON_ORDER + 1):
        angle = 2.0 * np.pi * k * day / SEASON_PERIOD
        cols += [np.cos(angle), np.sin(angle)]
    return np.column_stack(cols)


# Ridge weights of the model in scaled units: intercept and slope almost
# free, trend bends and seasonal terms held near zero unless the history
# supports them, so short series forecast along their trend.
TREND_PENALTY = 1e-6
CHANGEPOINT_PENALTY = 10.0
SEASON_PENALTY = 1.0


def predict(days, units, ahead, first: float | None = None, last: float | None = None) -> np.ndarray:
    """Fit the units of the given day numbers and predict those of the days ``ahead``.

    The history spans ``first`` to ``last``, by default the least and greatest of ``days``.
    Without any day, zeros are predicted.
    """
    day, y, future = (np.asarray(x, dtype=float) for x in (days, units, ahead))
    if not len(day):
        return np.zeros_like(future)
    first = day.min() if first is None else first
    span = max((day.max() if last is None else last) - first, 1.0)
    scale = float(np.max(np.abs(y))) or 1.0
    changes = _changepoints((day - first) / span)
    x = _design(day, first, span, changes)
    penalty = np.full(x.shape[1], SEASON_PENALTY)
    penalty[:2] = TREND_PENALTY
    penalty[2 : 2 + len(changes)] = CHANGEPOINT_PENALTY
    beta = np.linalg.solve(x.T @ x + np.diag(penalty), x.T @ (y / scale))
    return _design(future, first, span, changes) @ beta * scale


def fit_series(pdf: pd.DataFrame) -> pd.DataFrame:
    """Fit one series (its daily rows) and predict its horizon days.

    Input columns: series keys, ``day`` (day number), ``y`` (nullable),
    ``last_day`` and ``duration``. Output: series keys, ``day``, ``yhat``.
    """
    keys = pdf.iloc[0]
    last = float(keys["last_day"])
    obs = pdf[pdf["y"].notna()]
    future = last + np.arange(1, max(int(keys["duration"]), 0) + 1, dtype=float)
    return pd.DataFrame(
        {
            "request_id": keys["request_id"],
            "product_id": keys["product_id"],
            "retailer_id": keys["retailer_id"],
            "day": future.astype("int64"),
            "yhat": predict(obs["day"], obs["y"], future, float(pdf["day"].min()), last),
        }
    )


def forecast_demand(demand: DataFrame, eligible: DataFrame, requests: DataFrame) -> DataFrame:
    """Per eligible series: trend plus monthly seasonality, over its horizon.

    The shuffle groups each series' daily rows (bounded by the request's
    date range, never by the size of the data) into one ``applyInPandas``
    call; a product with many series spreads over many groups.
    """
    durations = validate_forecast_requests(requests).select(
        "request_id", F.col("forecast_duration").alias("duration")
    )
    rows = demand.join(eligible.select(*SERIES, "last_day"), SERIES).join(durations, "request_id")
    inputs = rows.select(
        *SERIES,
        F.unix_date("ds").cast("long").alias("day"),
        F.col("y").cast("double").alias("y"),
        F.unix_date("last_day").cast("long").alias("last_day"),
        "duration",
    )
    # Ship the model code with the task, so executors need not have this
    # package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    fitted = inputs.groupBy(*SERIES).applyInPandas(
        fit_series, "request_id long, product_id long, retailer_id long, day long, yhat double"
    )
    return fitted.select(
        "request_id",
        F.date_from_unix_date(F.col("day").cast("int")).alias("ds"),
        "product_id",
        "retailer_id",
        whole_units(F.col("yhat")).alias("item_quantity"),
    )


def forecast_status(requests: DataFrame, eligible: DataFrame) -> DataFrame:
    """Per request: ``ok``, its validation reason, or ``not enough data``."""
    checked = validate_forecast_requests(requests)
    counts = eligible.groupBy("request_id").agg(F.count(F.lit(1)).alias("n_series"))
    joined = checked.join(counts, "request_id", "left")
    n = F.coalesce(F.col("n_series"), F.lit(0).cast("long"))
    status = F.when(~F.col("is_valid"), F.col("reason")).when(n == 0, "not enough data").otherwise("ok")
    return joined.select("request_id", status.alias("status"), n.alias("n_series"))


# --- SQL statements of the same results (DuckDB dialect), used as test oracles.


def _request_date_sql(col: str) -> str:
    return (
        f"coalesce(case when regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') then cast(try_strptime({col}, '%Y-%m-%d') as date) end, "
        f"case when regexp_full_match({col}, '\\d{{4}}/\\d{{2}}/\\d{{2}}') then cast(try_strptime({col}, '%Y/%m/%d') as date) end)"
    )


VALIDATE_FORECAST_REQUESTS_SQL = f"""
with p as (
  select *, {_request_date_sql("start_date")} as s, {_request_date_sql("end_date")} as e from forecast_requests
),
r as (
  select *, case
    when product_ids is null or len(product_ids) = 0 then 'missing product_ids'
    when retailer_ids is null or len(retailer_ids) = 0 then 'missing retailer_ids'
    when start_date is null or start_date = '' then 'missing start_date'
    when end_date is null or end_date = '' then 'missing end_date'
    when s is null or e is null then 'bad date' end as reason
  from p
)
select request_id, reason is null as is_valid, reason, s as start_date, e as end_date,
       coalesce(forecast_duration, 7) as forecast_duration
from r
"""


HISTORY_SLICE_SQL = f"""
with v as ({VALIDATE_FORECAST_REQUESTS_SQL}),
req as (select f.*, v.start_date as s, v.end_date as e from forecast_requests f join v using (request_id) where v.is_valid),
h as (select * replace (cast(strptime(ds, '%Y/%m/%d') as date) as ds) from ({DAILY_AGGREGATES_SQL}))
select req.request_id, h.*
from req join h
  on list_contains(req.product_ids, h.product_id) and list_contains(req.retailer_ids, h.retailer_id)
 and h.ds between req.s and req.e
"""

HISTORY_JOINED_SQL = f"""
select h.request_id, h.ds, h.product_id, h.retailer_id, h.order_status, h.total_item_quantity,
       p.product_name, p.category, p.product_price,
       r.retailer_name, r.retailer_country, r.retailer_state, r.retailer_city
from ({HISTORY_SLICE_SQL}) h
left join product_catalog p using (product_id)
left join retailer_sites r using (retailer_id)
"""

SERIES_KEYS_SQL = f"""
select request_id, product_id, retailer_id, count(*) as n_rows from ({HISTORY_SLICE_SQL}) group by all
"""

DEMAND_SERIES_SQL = f"""
select request_id, product_id, retailer_id, ds, cast(sum(total_item_quantity) as bigint) as y
from ({HISTORY_SLICE_SQL}) group by all
"""

ELIGIBLE_SERIES_SQL = f"""
select request_id, product_id, retailer_id, count(distinct ds) as n_days, min(ds) as first_day, max(ds) as last_day
from ({DEMAND_SERIES_SQL}) group by all having count(distinct ds) >= 2
"""

FORECAST_HORIZON_SQL = f"""
select e.request_id, e.product_id, e.retailer_id, cast(e.last_day + cast(k as int) as date) as ds, cast(k as int) as step
from ({ELIGIBLE_SERIES_SQL}) e
join ({VALIDATE_FORECAST_REQUESTS_SQL}) v using (request_id),
     range(1, v.forecast_duration + 1) t(k)
"""

FORECAST_TREND_SQL = f"""
with fits as (
  select request_id, product_id, retailer_id,
         regr_slope(y, d) as b, regr_intercept(y, d) as a, regr_count(y, d) as n
  from (
    select *, cast(datediff('day', date '1970-01-01', ds) as double) as d, cast(y as double) as yy
    from ({DEMAND_SERIES_SQL})
  ) s(request_id, product_id, retailer_id, ds, y0, d, y)
  where y is not null
  group by all
  having regr_count(y, d) >= 2
),
f as (
  select h.request_id, h.ds, h.product_id, h.retailer_id,
         a + b * cast(datediff('day', date '1970-01-01', h.ds) as double) as yhat
  from ({FORECAST_HORIZON_SQL}) h join fits using (request_id, product_id, retailer_id)
)
select *, cast(case when yhat < 0 then 0 else floor(yhat) end as int) as item_quantity from f
"""
