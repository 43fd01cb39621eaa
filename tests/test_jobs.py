"""Jobs whose results are partly open (invented names, random values, model
output): their exact parts are checked against SQL or against each other,
the open parts by their stated bounds."""

import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from stockpulse import jobs, schemas
from stockpulse.functions import dates
from stockpulse.plans import dimensions, forecast, topic
from stockpulse.sources.tables import read_table
from tests.oracle import duck, rows_equal


def test_dim_retailers(spark, sf001):
    out = jobs.dim_retailers(spark, sf001)
    keys = [tuple(r) for r in out.drop("retailer_name").collect()]
    rows_equal(keys, duck(sf001).execute(dimensions.DIM_RETAILER_KEYS_SQL).fetchall())
    names = [r.retailer_name for r in out.collect()]
    assert None not in names and len(set(names)) == len(names)


def test_inventory_init(spark, odd):
    inv = jobs.inventory_init(spark, odd)
    n_products = jobs.dim_products(spark, odd).count()
    n_retailers = jobs.dim_retailers(spark, odd).count()
    assert inv.count() == n_products * n_retailers
    assert inv.select("product_id", "retailer_id").distinct().count() == inv.count()
    b = inv.agg(F.min("quantity_on_hand"), F.max("quantity_on_hand"), F.min("reorder_level"), F.max("reorder_level")).first()
    assert 100 <= b[0] and b[1] <= 9999 and 0 <= b[2] and b[3] <= 9999


def test_load_dimensions_once(spark, odd):
    target = tempfile.mkdtemp(prefix="stockpulse-dims-")
    lines = read_table(spark, odd, "order_lines")
    marks = read_table(spark, odd, "load_marks")
    first = {r.module: (r.created_before, r.rows_written) for r in dimensions.load_dimensions(spark, lines, marks, target).collect()}
    flags = {r.module: bool(r.created) for r in marks.collect()}
    for module, (before, written) in first.items():
        assert before == flags.get(module, False)
        assert (written == 0) == before
    assert first["customers"][1] == jobs.dim_customers(spark, odd).count()
    assert first["inventory"][1] == jobs.dim_products(spark, odd).count() * spark.read.parquet(
        os.path.join(target, "retailers")
    ).count()
    # Tables built from the shared deduplicated export equal the dimensions
    # built on their own from the raw export.
    alone = {"products": jobs.dim_products, "locations": jobs.dim_locations, "customers": jobs.dim_customers, "retailers": jobs.dim_retailers}
    for module, job in alone.items():
        if not first[module][0]:
            written = spark.read.parquet(os.path.join(target, module))
            expected = job(spark, odd)
            assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0, module
    second = dimensions.load_dimensions(spark, lines, marks, target).collect()
    assert all(r.created_before and r.rows_written == 0 for r in second)
    stored = spark.read.parquet(os.path.join(target, "load_marks")).groupBy("module").agg(F.max("created").alias("c"))
    assert all({r.module: r.c for r in stored.collect()}[m] for m in dimensions.LOAD_ORDER)


def test_replay_resumes_without_gaps(spark, sf001):
    lines = read_table(spark, sf001, "order_lines")
    sites = read_table(spark, sf001, "retailer_sites")
    out = tempfile.mkdtemp(prefix="stockpulse-replay-")
    start = spark.createDataFrame([(1, 100)], "id int, num_sent long")
    pos = topic.publish_replay(spark, lines, sites, start, out)
    state = spark.read.parquet(os.path.join(out, "replay_state"))
    assert state.agg(F.max("num_sent")).first()[0] == pos
    again = topic.publish_replay(spark, lines, sites, state, out)
    assert again == pos
    records = spark.read.parquet(os.path.join(out, "records"))
    seqs = [r.seq for r in records.select("seq").orderBy("seq").collect()]
    assert seqs == list(range(101, pos + 1))
    total = jobs.order_events(spark, sf001).count()
    assert pos == total
    value = records.where("seq = 101").first().value
    assert value.startswith('{"transaction_type":')


def test_late_penalty_bounds(spark, sf001):
    out = jobs.late_penalty(spark, sf001)
    assert out.count() == jobs.recent_window(spark, sf001).count()
    bad = out.where(
        (F.col("late_penalty") < F.col("late_risk")) | (F.col("late_penalty") > 5 * F.col("late_risk"))
    ).count()
    assert bad == 0
    factor = F.col("late_penalty") / F.col("late_risk")
    ratio, n, least, most = out.where("late_risk > 0").agg(F.avg(factor), F.count(factor), F.min(factor), F.max(factor)).first()
    # factors are drawn afresh each time: their mean strays by its standard error, 4 / sqrt(12 n)
    assert abs(ratio - 3) < 5 * 4 / (12 * n) ** 0.5 and least < 1.5 and most > 4.5


def test_forecast_demand_rows(spark, sf001):
    got = jobs.forecast_demand(spark, sf001)
    horizon = jobs.forecast_horizon(spark, sf001)
    keys = ["request_id", "product_id", "retailer_id", "ds"]
    assert got.count() == horizon.count()
    assert got.select(*keys).exceptAll(horizon.select(*keys)).count() == 0
    assert got.where("item_quantity < 0 or item_quantity is null").count() == 0


def test_stream_jobs_registered_equal_batch(spark, odd):
    rows_equal(
        [tuple(r) for r in jobs.stream_daily_aggregates(spark, odd).collect()],
        [tuple(r) for r in jobs.daily_aggregates(spark, odd).collect()],
    )


def test_forecast_service_writes_status(spark, odd):
    out = tempfile.mkdtemp(prefix="stockpulse-forecast-")
    forecasts = jobs.run_forecast_service(spark, odd, out)
    assert forecasts.count() == jobs.forecast_demand(spark, odd).count()
    status = {r.request_id: r.status for r in spark.read.parquet(os.path.join(out, "status")).collect()}
    valid = {r.request_id: r.reason for r in jobs.validate_forecast_requests(spark, odd).collect()}
    assert set(status) == set(valid)
    for rid, reason in valid.items():
        if reason:
            assert status[rid] == reason
        else:
            assert status[rid] in ("ok", "not enough data")


def test_export_csv_reader(spark):
    from stockpulse.sources.export import EXPORT_HEADER, read_export_csv

    # A two-line export written for the test, in the export's encoding.
    header = list(EXPORT_HEADER.values())
    values = {
        "type": "CASH", "days_for_shipping_real": "3", "days_for_shipment_scheduled": "4",
        "delivery_status": "Advance shipping", "late_delivery_risk": "0", "order_date": "1/31/2018 22:56",
        "order_id": "77", "order_item_id": "1", "product_card_id": "1360", "order_item_quantity": "1",
        "order_status": "COMPLETE", "shipping_date": "2/3/2018 22:56", "shipping_mode": "Standard Class",
        "customer_id": "20755", "product_name": "Señora Tent", "category_name": "Camping",
        "product_price": "327.75", "customer_fname": "Mary", "customer_lname": "", "customer_segment": "Consumer",
        "customer_country": "EE. UU.", "customer_state": "PR", "customer_city": "Caguas",
        "customer_zipcode": "725", "market": "Pacific Asia", "order_country": "Indonesia",
        "order_region": "Southeast Asia", "order_state": "Java Occidental", "order_city": "Bekasi", "order_zipcode": "",
    }
    row = ",".join(values[k] for k in EXPORT_HEADER)
    path = os.path.join(tempfile.mkdtemp(prefix="stockpulse-csv-"), "export.csv")
    with open(path, "w", encoding="iso-8859-1") as f:
        f.write(",".join(header) + "\n" + row + "\n" + row.replace(",1,1360,", ",2,1360,") + "\n")
    df = read_export_csv(spark, path)
    rows = df.orderBy("pos").collect()
    assert [r.pos for r in rows] == [1, 2] and [r.order_item_id for r in rows] == [1, 2]
    assert rows[0].product_name == "Señora Tent"
    assert float(rows[0].product_price) == 327.75 and rows[0].customer_zipcode == 725.0
    assert rows[0].order_zipcode is None
    assert df.columns == [f.name for f in schemas.ORDER_LINES.fields]

    # Two files, the second larger (read first by size): positions follow
    # file order, then line order.
    folder = tempfile.mkdtemp(prefix="stockpulse-csv2-")
    for name, ids in (("a.csv", [10, 11]), ("b.csv", [20, 21, 22, 23, 24])):
        with open(os.path.join(folder, name), "w", encoding="iso-8859-1") as f:
            f.write(",".join(header) + "\n")
            for i in ids:
                f.write(row.replace(",1,1360,", f",{i},1360,") + "\n")
    both = read_export_csv(spark, folder).orderBy("pos").collect()
    assert [r.order_item_id for r in both] == [10, 11, 20, 21, 22, 23, 24]
    assert [r.pos for r in both] == list(range(1, 8))


def test_sql_views(spark, sf001):
    views = jobs.register_views(spark, sf001)
    assert {"order_view", "daily_aggregates", "inventory", "order_lines"} <= set(views)
    recent = spark.sql(
        "select count(*) from order_view "
        "where order_date between (select max(order_date) from order_view) - 30 and (select max(order_date) from order_view)"
    ).first()[0]
    assert recent == jobs.recent_window(spark, sf001).count()


def test_jdbc_options():
    from stockpulse.sources.jdbc import JdbcStore

    # Connection values made up for the test; nothing is contacted.
    store = JdbcStore("jdbc:postgresql://db.example/store", user="reader", password="not-a-secret")
    opts = store.options("daily_aggregates", partition_column="product_id", lower=1, upper=5000, num_partitions=16)
    assert opts["partitionColumn"] == "product_id" and opts["numPartitions"] == "16"
    assert opts["dbtable"] == "daily_aggregates" and opts["user"] == "reader"
    with pytest.raises(ValueError):
        store.options("products", partition_column="product_id")


def test_history_slice_by_list_and_by_sales(spark):
    """Requests naming fewer retailers than sold a product, more of them, and unknown ones."""
    columns = "ds string, product_id long, retailer_id long, order_status string, avg_real_shipping_days double, avg_scheduled_shipping_days double, avg_late_risk double, total_item_quantity int"
    daily = spark.createDataFrame([(f"2017/01/0{d}", p, r, "A", 1.0, 1.0, 0.0, d) for d in (1, 2, 3) for p, r in ((1, 1), (1, 2), (1, 3), (2, 1))], columns)
    asked = [(1, [1, 1], [2, 9], "2017-01-01", "2017-01-02", 7), (2, [2, 1, 8], [1, 1, 3, 9], "2017-01-02", "2017-01-02", 7), (3, [1], [1], "", "2017-01-02", 7)]
    got = forecast.history_slice(spark.createDataFrame(asked, schemas.FORECAST_REQUESTS), daily).collect()
    assert sorted((r.request_id, r.product_id, r.retailer_id, r.ds.day) for r in got) == [(1, 1, 2, 1), (1, 1, 2, 2), (2, 1, 1, 2), (2, 1, 3, 2), (2, 2, 1, 2)]


@pytest.mark.parametrize("job", ["history_slice", "forecast_trend", "forecast_status", "demand_series"])
def test_history_is_not_broadcast(spark, tmp_path, monkeypatch, job):
    for name in ("forecast_requests", "order_messages", "product_catalog", "retailer_sites"):
        spark.createDataFrame([], schemas.TABLES[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    monkeypatch.setattr(jobs, "_materialized", lambda df: df)
    plan = getattr(jobs, job)(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin \[product_id#\d+L, retailer_id#\d+L\]", plan)


def test_fields_asked_for_are_parsed_once(spark, tmp_path):
    spark.createDataFrame([], schemas.ORDER_MESSAGES).write.parquet(str(tmp_path / "messages"))
    orders = topic.decode_orders(spark.read.parquet(str(tmp_path / "messages")), ("order_date", "product_id"))
    days = orders.where(dates.day_key_date(F.substring("order_date", 1, 10)).isNotNull())
    plan = days._jdf.queryExecution().optimizedPlan().toString()
    assert "transaction_type" not in plan and plan.count("variant_get") == 1


@pytest.mark.parametrize("job", ["demand_series", "forecast_status", "forecast_trend"])
def test_forecasts_read_only_the_units_of_the_history(spark, sf001, monkeypatch, job):
    written = jobs._materialized
    monkeypatch.setattr(jobs, "_materialized", lambda df: df if "y" in df.columns else written(df))
    plan = getattr(jobs, job)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "retailer_id" in plan and "avg_real_shipping_days" not in plan
