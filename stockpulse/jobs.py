"""Ready-to-run jobs: each takes a session and the folder holding the store's
Parquet tables and returns the job's result as a DataFrame.

Jobs that maintain a table (the streaming jobs, the dimension bootstrap, the
replay) write under a fresh folder below the session's checkpoint folder
(``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.functions import dates
from stockpulse.plans import aggregates, dashboard, dimensions, forecast, inventory, lines, planning, quality, sales, topic
from stockpulse.session import job_folder
from stockpulse.sources.tables import read_table, table_path
from stockpulse.streaming import jobs as streams


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _materialized(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a table in a job folder and read it from there.

    Used where a job reads the same derived table more than once (a scalar
    subquery and the main query, or several model steps), so the topic is
    decoded and aggregated once, and each reader takes only the columns it
    needs. The write also cuts the lineage, so a lost executor does not
    recompute the whole chain.
    """
    return _written(df, "steps")


# --- raw order export -------------------------------------------------------


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.dim_products(_t(spark, data_dir, "order_lines"))


def dim_retailers(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.dim_retailers(_t(spark, data_dir, "order_lines"))


def dim_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.dim_locations(_t(spark, data_dir, "order_lines"))


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.dim_customers(_t(spark, data_dir, "order_lines"))


def inventory_init(spark: SparkSession, data_dir: str) -> DataFrame:
    ol = _t(spark, data_dir, "order_lines")
    return dimensions.inventory_init(dimensions.dim_products(ol), dimensions.dim_retailers(ol))


def clean_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.clean_zip(_t(spark, data_dir, "order_lines"))


def state_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.state_region(_t(spark, data_dir, "order_lines"))


def load_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.load_guard(_t(spark, data_dir, "load_marks"), spark)


def load_dimensions(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """The dimension bootstrap; give a ``target_dir`` for tables that last, where a
    second run finds the flags of the first and writes nothing."""
    return dimensions.load_dimensions(
        spark, _t(spark, data_dir, "order_lines"), _t(spark, data_dir, "load_marks"), target_dir or job_folder(spark, "dimensions")
    )


def _written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as a table in a fresh job folder and return the table."""
    path = job_folder(df.sparkSession, job)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def quarantine_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines with unreadable dates, written to a quarantine table."""
    return _written(lines.quarantine_order_lines(_t(spark, data_dir, "order_lines")), "quarantine_order_lines")


def reformat_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.reformat_dates(_t(spark, data_dir, "order_lines"))


def unix_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.unix_day(_t(spark, data_dir, "order_lines"))


def order_retailer(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.order_retailer(_t(spark, data_dir, "order_lines"), _t(spark, data_dir, "retailer_sites"))


def order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = lines.order_events(_t(spark, data_dir, "order_lines"), _t(spark, data_dir, "retailer_sites"))
    return ev.select(*lines.EVENT_COLUMNS)


def json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic.json_roundtrip(order_events(spark, data_dir))


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines the replay cannot send (bad dates, no retailer), written
    to a quarantine table."""
    return _written(
        topic.lines_quarantine(_t(spark, data_dir, "order_lines"), _t(spark, data_dir, "retailer_sites")),
        "replay_quarantine",
    )


def replay_orders(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Send the orders that are still to be sent and return them as they were written.
    With a ``target_dir`` that lasts, a second run goes on after the first one's position."""
    out = target_dir or job_folder(spark, "replay")
    state = topic.replay_position(spark, _t(spark, data_dir, "replay_state"), out)
    sent = state.first().num_sent
    topic.publish_replay(spark, _t(spark, data_dir, "order_lines"), _t(spark, data_dir, "retailer_sites"), state, out)
    return topic.read_replay(spark, out, sent)


# --- order topic ------------------------------------------------------------


def decode_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic.decode_orders(_t(spark, data_dir, "order_messages"))


def order_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undecodable topic records, written to a quarantine table."""
    return _written(topic.order_rejects(_t(spark, data_dir, "order_messages")), "order_rejects")


def dedup_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic.dedup_redeliveries(_t(spark, data_dir, "order_messages"))


def drain_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic.drain_topic(_t(spark, data_dir, "order_messages"))


def message_keys_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic.message_keys_check(_t(spark, data_dir, "order_messages"))


def new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic.new_products(_t(spark, data_dir, "order_messages"), _t(spark, data_dir, "product_catalog"))


def countable_events(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = topic.decode_orders(_t(spark, data_dir, "order_messages"), aggregates.COUNTED)
    return aggregates.countable_events(ev, _t(spark, data_dir, "product_catalog"), _t(spark, data_dir, "retailer_sites"))


def daily_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily aggregate table computed over the whole topic in one batch
    (equal to the streaming job's table once it has caught up)."""
    return aggregates.daily_aggregates(countable_events(spark, data_dir))


def daily_aggregates_int_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.daily_aggregates_int_avg(countable_events(spark, data_dir))


def topic_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the topic accounted for: counted, or why not."""
    return aggregates.topic_audit(
        _t(spark, data_dir, "order_messages"), _t(spark, data_dir, "product_catalog"), _t(spark, data_dir, "retailer_sites")
    )


def inventory_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.inventory_balance(
        topic.decode_orders(_t(spark, data_dir, "order_messages")), _t(spark, data_dir, "stock_snapshot")
    )


def inventory_last_write(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.inventory_last_write(
        topic.decode_orders(_t(spark, data_dir, "order_messages")), _t(spark, data_dir, "stock_snapshot")
    )


def inventory_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.inventory_join(
        topic.decode_orders(_t(spark, data_dir, "order_messages")), _t(spark, data_dir, "stock_snapshot")
    )


def reorder_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.reorder_items(inventory_balance(spark, data_dir))


def reorder_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.reorder_alerts(inventory_balance(spark, data_dir), _t(spark, data_dir, "retailer_sites"))


# --- streaming jobs, run until caught up ----------------------------------------


def _run(job: streams.StreamJob, spark: SparkSession) -> DataFrame:
    job.wait()
    return job.table.read(spark)


def stream_daily_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    job = streams.start_daily_aggregates(
        spark,
        table_path(data_dir, "order_messages"),
        _t(spark, data_dir, "product_catalog"),
        _t(spark, data_dir, "retailer_sites"),
        job_folder(spark, "daily_aggregates"),
        available_now=True,
    )
    return _run(job, spark)


def stream_inventory_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    job = streams.start_inventory_balance(
        spark, table_path(data_dir, "order_messages"), _t(spark, data_dir, "stock_snapshot"),
        job_folder(spark, "inventory_balance"), available_now=True,
    )
    return _run(job, spark)


def stream_inventory_last_write(spark: SparkSession, data_dir: str) -> DataFrame:
    job = streams.start_inventory_last_write(
        spark, table_path(data_dir, "order_messages"), _t(spark, data_dir, "stock_snapshot"),
        job_folder(spark, "inventory_last_write"), available_now=True,
    )
    return _run(job, spark)


def stream_live_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The real-time dashboard's KPIs per hour of arrival, kept by a streaming job."""
    job = streams.start_live_kpis(
        spark,
        table_path(data_dir, "order_messages"),
        _t(spark, data_dir, "product_catalog"),
        _t(spark, data_dir, "retailer_sites"),
        job_folder(spark, "live_kpis"),
        available_now=True,
    )
    return _run(job, spark)


# --- data quality -------------------------------------------------------------


def _store(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    names = ["product_catalog", "retailer_sites", "stock_snapshot", "load_marks", "replay_state"]
    tables = {n: _t(spark, data_dir, n) for n in names}
    tables["daily_aggregates"] = daily_aggregates(spark, data_dir)
    return tables


def check_pk(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_pk(_store(spark, data_dir))


def check_fk(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_fk(_store(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_not_null(_store(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique(_t(spark, data_dir, "retailer_sites"))


# --- dashboard ----------------------------------------------------------------


def delivery_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.delivery_by_state(countable_events(spark, data_dir), _t(spark, data_dir, "retailer_sites"))


def order_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.order_view(
        daily_aggregates(spark, data_dir),
        _t(spark, data_dir, "retailer_sites"),
        _t(spark, data_dir, "product_catalog"),
        inventory_balance(spark, data_dir),
    )


def sales_view(spark: SparkSession, data_dir: str, daily: DataFrame | None = None) -> DataFrame:
    """The order view without stock, over all daily aggregates or those given."""
    rows = daily_aggregates(spark, data_dir) if daily is None else daily
    return dashboard.sales_view(rows, _t(spark, data_dir, "retailer_sites"), _t(spark, data_dir, "product_catalog"))


def recent_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest 31 days of the sales view. The topic is read once; the latest day is
    looked up in the aggregates, which are much smaller."""
    daily = _materialized(daily_aggregates(spark, data_dir))
    recent = dashboard.recent_days(daily, dates.day_key_date(F.col("ds")))
    return sales_view(spark, data_dir, recent).select(*dashboard.RECENT_COLUMNS)


def kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.kpis(recent_window(spark, data_dir))


def kpi_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.kpi_tiles(kpis(spark, data_dir))


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.status_counts(recent_window(spark, data_dir))


def top_retailers(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.top_retailers(recent_window(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.top_products(recent_window(spark, data_dir))


def late_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.late_penalty(recent_window(spark, data_dir))


def preset_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.preset_range(_t(spark, data_dir, "view_requests"))


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.date_range(_t(spark, data_dir, "view_requests"), sales_view(spark, data_dir))


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.date_bounds(sales_view(spark, data_dir))


def dashboard_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.dashboard_view(_t(spark, data_dir, "view_requests"), sales_view(spark, data_dir))


def sales_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales of every product and retailer, with the month before and the share."""
    catalog = _t(spark, data_dir, "product_catalog")
    monthly = _materialized(sales.monthly_sales(daily_aggregates(spark, data_dir), catalog))
    return sales.sales_trends(monthly, catalog, _t(spark, data_dir, "retailer_sites"))


# --- forecast -----------------------------------------------------------------


def validate_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.validate_forecast_requests(_t(spark, data_dir, "forecast_requests"))


def history_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = _materialized(daily_aggregates(spark, data_dir))
    return forecast.history_slice(_t(spark, data_dir, "forecast_requests"), daily)


def history_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.history_joined(
        history_slice(spark, data_dir), _t(spark, data_dir, "product_catalog"), _t(spark, data_dir, "retailer_sites")
    )


def series_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.series_keys(history_slice(spark, data_dir))


def demand_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.demand_series(history_slice(spark, data_dir))


def eligible_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.eligible_series(demand_series(spark, data_dir))


def forecast_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.forecast_horizon(eligible_series(spark, data_dir), _t(spark, data_dir, "forecast_requests"))


def forecast_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    demand = _materialized(demand_series(spark, data_dir))
    eligible = forecast.eligible_series(demand)
    horizon = forecast.forecast_horizon(eligible, _t(spark, data_dir, "forecast_requests"))
    return forecast.forecast_trend(demand, eligible, horizon)


def forecast_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecasts of every request; why a request has none is written beside them."""
    return run_forecast_service(spark, data_dir, job_folder(spark, "forecast"))


def forecast_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.forecast_status(_t(spark, data_dir, "forecast_requests"), eligible_series(spark, data_dir))


def run_forecast_service(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Answer every forecast request: forecasts to ``out_dir/forecasts`` and
    one status row per request (ok, the validation reason, or not enough
    data) to ``out_dir/status``. Returns the written forecasts."""
    requests = _t(spark, data_dir, "forecast_requests")
    demand = _materialized(demand_series(spark, data_dir))
    eligible = forecast.eligible_series(demand)
    forecast.forecast_status(requests, eligible).write.mode("overwrite").parquet(f"{out_dir}/status")
    forecast.forecast_demand(demand, eligible, requests).write.mode("overwrite").parquet(f"{out_dir}/forecasts")
    return spark.read.parquet(f"{out_dir}/forecasts")


def forecast_backtest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The forecast held against each series' last week: days to ``out_dir/days``, their
    mean absolute error to ``out_dir/error``. Returns the days."""
    out = out_dir or job_folder(spark, "backtest")
    planning.forecast_backtest(planning.pair_demand(daily_aggregates(spark, data_dir))).write.mode("overwrite").parquet(f"{out}/days")
    tested = spark.read.parquet(f"{out}/days")
    planning.forecast_error(tested).write.mode("overwrite").parquet(f"{out}/error")
    return tested


def forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute error of the forecast over all days held out."""
    out = job_folder(spark, "backtest")
    forecast_backtest(spark, data_dir, out)
    return spark.read.parquet(f"{out}/error")


def stock_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stock position after next week's forecast demand, and whether to reorder."""
    events = topic.decode_orders(_t(spark, data_dir, "order_messages"), ("item_quantity", *aggregates.KEY_FIELDS))
    by_day = _materialized(
        planning.ordered_by_day(events, _t(spark, data_dir, "product_catalog"), _t(spark, data_dir, "retailer_sites"))
    )
    return planning.stock_plan(by_day, _t(spark, data_dir, "stock_snapshot"))


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register the store's tables and the derived tables as temporary views
    for ``spark.sql``: every table of the folder, ``daily_aggregates``,
    ``inventory`` (balance) and ``order_view``. Returns the view names."""
    from stockpulse import schemas

    names = []
    for name in schemas.TABLES:
        _t(spark, data_dir, name).createOrReplaceTempView(name)
        names.append(name)
    derived = {
        "daily_aggregates": daily_aggregates(spark, data_dir),
        "inventory": inventory_balance(spark, data_dir),
        "order_view": order_view(spark, data_dir),
    }
    for name, df in derived.items():
        df.createOrReplaceTempView(name)
        names.append(name)
    return names
