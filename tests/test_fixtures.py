"""Small literal inputs for the cases the generated tables barely reach.

All rows here are made up for the tests."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from stockpulse import schemas
from stockpulse.functions import address, dates, events
from stockpulse.operators.keys import number_rows
from stockpulse.plans import aggregates, dashboard, dimensions, forecast, topic


def _line(pos, **kw):
    base = dict(
        pos=pos, type="CASH", days_for_shipping_real=1, days_for_shipment_scheduled=2,
        delivery_status="Shipping on time", late_delivery_risk=0, order_date="1/2/2015 10:00",
        order_id=1, order_item_id=pos + 100, product_card_id=1, order_item_quantity=1,
        order_status="COMPLETE", shipping_date="1/3/2015 10:00", shipping_mode="Same Day",
        customer_id=1, product_name="Tent", category_name="Camping", product_price=Decimal("10.00"),
        customer_fname="Ann", customer_lname="Lee", customer_segment="Consumer",
        customer_country="EE. UU.", customer_state="CA", customer_city="Fresno",
        customer_zipcode=93650.0, market="USCA", order_country="Estados Unidos",
        order_region="West of USA", order_state="California", order_city="Fresno", order_zipcode=None,
    )
    base.update(kw)
    return Row(**base)


def lines_df(spark, rows):
    return spark.createDataFrame(rows, schemas.ORDER_LINES)


def test_export_dates(spark):
    df = spark.createDataFrame(
        [("1/31/2018 22:56",), ("01/05/2018 02:06",), ("2/30/2018 1:00",), ("1/1/2018 24:00",),
         ("2016-03-04 10:15",), ("",), ("n/a",), (None,), ("1/1/18 1:00",)],
        "s string",
    )
    got = [r[0] for r in df.select(dates.event_text(dates.export_timestamp(F.col("s")))).collect()]
    assert got == ["2018/01/31 22:56", "2018/01/05 02:06", None, None, None, None, None, None, None]


def test_unix_day_and_request_dates(spark):
    df = spark.createDataFrame([("2015/01/02 10:00",)], "s string")
    assert df.select(dates.day_number(dates.event_timestamp(F.col("s")))).first()[0] == 16437
    req = spark.createDataFrame([("2015-01-31",), ("2015/01/31",), ("2015-02-30",), ("2015-01/31",), ("31/01/2015",)], "s string")
    got = [r[0] for r in req.select(dates.request_date(F.col("s"))).collect()]
    assert got == [dt.date(2015, 1, 31), dt.date(2015, 1, 31), None, None, None]


def test_zip_and_region(spark):
    df = spark.createDataFrame([(None, "CA"), (725.0, "PR"), (90027.0, "AK"), (12.9, None), (1.0, "ca")], "z double, s string")
    got = df.select(address.clean_zip(F.col("z")), address.state_region(F.col("s"))).collect()
    assert [tuple(r) for r in got] == [("", "West of USA"), ("725", "Caribbean"), ("90027", None), ("12", None), ("1", None)]


def test_keep_first_and_last(spark):
    rows = [
        _line(1, product_card_id=7, product_name="Stove", customer_id=5, customer_segment="Consumer"),
        _line(2, product_card_id=7, product_name="STOVE ", customer_id=5, customer_segment="Corporate"),
        # a repeat of line 2 with a later position: dropped
        _line(3, order_item_id=102, product_card_id=7, product_name="other", customer_id=5, customer_segment="Home Office"),
    ]
    df = lines_df(spark, rows)
    prod = dimensions.dim_products(df).collect()
    assert [(r.product_id, r.product_name) for r in prod] == [(7, "Stove")]
    cust = dimensions.dim_customers(df).collect()
    assert [(r.customer_id, r.segment) for r in cust] == [(5, "Corporate")]


def test_locations_and_customer_match(spark):
    rows = [
        _line(1, customer_state="AK", customer_city="Nome", customer_zipcode=None, order_region=None,
              order_city="Nome", order_state="AK", order_country="EE. UU."),
        _line(2, customer_id=2, customer_state="CA", customer_city="Fresno"),
    ]
    df = lines_df(spark, rows)
    locs = dimensions.dim_locations(df).orderBy("location_id").collect()
    assert [(r.location_id, r.city, r.zip_code, r.region) for r in locs] == [
        (1, "Nome", "", None),
        (2, "Fresno", "93650", "West of USA"),
        (3, "Fresno", "", "West of USA"),
    ]
    cust = {r.customer_id: r.location_id for r in dimensions.dim_customers(df).collect()}
    assert cust == {1: 1, 2: 2}


def test_retailers_numbered_by_first_line(spark):
    rows = [
        _line(5, customer_city="B"),
        _line(1, customer_city="A"),
        _line(3, customer_city="B"),
        _line(9, customer_city="C"),
    ]
    out = dimensions.dim_retailers(lines_df(spark, rows)).orderBy("retailer_id").collect()
    assert [(r.retailer_id, r.retailer_city) for r in out] == [(1, "A"), (2, "B"), (3, "C")]
    assert len({r.retailer_name for r in out}) == 3


def test_number_rows_is_dense_across_partitions(spark):
    df = spark.range(0, 5000, 1, 7).select((F.col("id") * 3 + 11).alias("k"))
    out = number_rows(df.repartition(5), ["k"], "n").orderBy("k").collect()
    assert [r.n for r in out] == list(range(1, 5001))
    assert [r.k for r in out] == [i * 3 + 11 for i in range(5000)]


def _events(spark, rows):
    schema = "topic_partition int, msg_offset long, arrival_ts timestamp, product_id long, retailer_id long, item_quantity int"
    return spark.createDataFrame(rows, schema)


def test_delivery_by_state(spark):
    # Retailers 1 and 2 share a state, retailer 3 is alone in its state and
    # reports no real shipping days; one late-risk value is missing.
    cols = "ds string, product_id long, retailer_id long, order_status string, real_shipping_days int, scheduled_shipping_days int, late_risk int, item_quantity int"
    ev = spark.createDataFrame(
        [
            ("2015/01/01", 1, 1, "COMPLETE", 4, 2, 1, 3),
            ("2015/01/01", 1, 2, "COMPLETE", 1, 2, 0, 1),
            ("2015/01/02", 2, 2, "PENDING", 3, 3, None, None),
            ("2015/01/02", 2, 3, "PENDING", None, 4, 1, 2),
        ],
        cols,
    )
    sites = spark.createDataFrame(
        [(1, "A", "US", "CA", "Fresno"), (2, "B", "US", "CA", "Davis"), (3, "C", "US", "TX", "Waco")], schemas.RETAILER_SITES
    )
    got = {r.retailer_state: tuple(r)[2:] for r in dashboard.delivery_by_state(ev, sites).collect()}
    assert got == {"CA": (3, 8 / 3, 7 / 3, 0.5, 1, 4), "TX": (1, None, 4.0, 1.0, 0, 2)}


def test_json_roundtrip(spark):
    # Made-up events: texts with quotes, backslashes, accents and a newline,
    # all-null fields, and the largest long id.
    cols = "pos long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.ORDER_EVENT.fields)
    rows = [
        (1, 'say "hi"', 2, 4, "Late\\delivery", 1, "2015/01/02 10:00", 9223372036854775807, 5, 3, "CLOSED",
         "2015/01/03 10:00", "caf\u00e9\nline", 7, 8),
        (2, *([None] * 14)),
    ]
    ev = spark.createDataFrame(rows, cols)
    assert sorted(topic.json_roundtrip(ev).collect()) == sorted(ev.collect())


def test_int_average(spark):
    rows = [("2015/01/01", 1, 1, "COMPLETE", d, 1, 0, 1) for d in (1, 2, 2)]
    df = spark.createDataFrame(
        rows,
        "ds string, product_id long, retailer_id long, order_status string, real_shipping_days int, "
        "scheduled_shipping_days int, late_risk int, item_quantity int",
    )
    exact = aggregates.daily_aggregates(df).first()
    trunc = aggregates.daily_aggregates_int_avg(df).first()
    assert exact.avg_real_shipping_days == pytest.approx(5 / 3)
    assert trunc.avg_real_shipping_days == 1.0
    assert exact.total_item_quantity == 3


def test_top_k_ties_and_nulls(spark):
    rows = [(f"n{i:02d}", 100 - i) for i in range(9)] + [("zeta", 50), ("alpha", 50), (None, 999)]
    df = spark.createDataFrame(rows, "product_name string, item_quantity int")
    out = dashboard.top_products(df).collect()
    assert len(out) == 10
    assert out[-1].product_name == "alpha" and out[-1].rank == 10
    assert all(r.product_name is not None for r in out)


def test_recent_window_bounds(spark):
    latest = dt.date(2017, 12, 31)
    days = [latest - dt.timedelta(days=31), latest - dt.timedelta(days=30), latest]
    view = spark.createDataFrame(
        [(d, 1, 1, "COMPLETE", 1.0, 0.0, 1, "r", "p", 1.0) for d in days],
        "order_date date, product_id long, retailer_id long, delivery_status string, real_shipping_days double, "
        "late_risk double, item_quantity int, retailer_name string, product_name string, gross_sales double",
    )
    got = sorted(r.order_date for r in dashboard.recent_window(view).collect())
    assert got == days[1:]


def test_preset(spark):
    req = spark.createDataFrame(
        [(1, "Previous Month", dt.date(2015, 1, 5)), (2, "previous week", dt.date(2016, 1, 1)), (3, None, None)],
        schemas.VIEW_REQUESTS,
    )
    out = {r.request_id: (r.start_date, r.end_date) for r in dashboard.preset_range(req).collect()}
    assert out[1] == (dt.date(2015, 1, 1), dt.date(2015, 1, 5))
    assert out[2] == (dt.date(2015, 12, 2), dt.date(2016, 1, 1))
    assert out[3] == (dt.date(2024, 12, 31), dt.date(2025, 1, 30))


def test_new_products(spark):
    # old catalogue {1, 2}; topic events for products 2, 3, 3
    catalog = spark.createDataFrame([(1, "a", "c", Decimal("1.00")), (2, "b", "c", Decimal("1.00"))], schemas.PRODUCT_CATALOG)
    vals = ['{"product_id": 2}', '{"product_id": 3}', '{"product_id": 3}']
    msgs = spark.createDataFrame(
        [(0, i, "1", v, dt.datetime(2025, 1, 6)) for i, v in enumerate(vals)], schemas.ORDER_MESSAGES
    )
    assert [tuple(r) for r in topic.new_products(msgs, catalog).collect()] == [(3, 2)]
    empty = spark.createDataFrame([], schemas.PRODUCT_CATALOG)
    assert sorted(r.product_id for r in topic.new_products(msgs, empty).collect()) == [2, 3]


def test_json_decoding(spark):
    vals = [
        '{"order_id": 5, "item_quantity": 2, "status": "COMPLETE"}',
        '{"order_id": 5, "status": "COMPLETE"}',
        '{"order_id": 5, "item_quantity": "2", "extra": 1}',
        '{"order_id": 5, "item_quantity": 2',
        None,
        "[1, 2]",
    ]
    msgs = spark.createDataFrame(
        [(0, i, "1", v, dt.datetime(2025, 1, 6)) for i, v in enumerate(vals)], schemas.ORDER_MESSAGES
    )
    dec = {r.msg_offset: r for r in topic.decode_orders(msgs).collect()}
    assert sorted(dec) == [0, 1, 2]
    assert dec[0].item_quantity == 2 and dec[1].item_quantity is None and dec[2].item_quantity is None
    assert dec[2].order_id == 5
    rej = {r.msg_offset: r.reason for r in topic.order_rejects(msgs).collect()}
    assert rej == {3: "malformed json", 4: "null value", 5: "malformed json"}
    # Text fields hold only JSON strings: numbers, booleans, objects and nulls
    # give null, escapes are decoded, other fields of the record are kept.
    typed = [
        '{"order_id": 7, "status": 5, "shipping_mode": "Standard Class"}',
        '{"order_id": 8, "status": true, "delivery_status": {"a": 1}, "order_date": ["x"]}',
        '{"order_id": 9, "status": null, "shipping_data": "caf\\u00e9 \\"x\\"", "late_risk": 1.5}',
    ]
    tmsgs = spark.createDataFrame(
        [(1, i, "1", v, dt.datetime(2025, 1, 6)) for i, v in enumerate(typed)], schemas.ORDER_MESSAGES
    )
    got = {r.order_id: r for r in topic.decode_orders(tmsgs).collect()}
    assert got[7].status is None and got[7].shipping_mode == "Standard Class"
    assert (got[8].status, got[8].delivery_status, got[8].order_date) == (None, None, None)
    assert got[9].status is None and got[9].shipping_data == 'caf\u00e9 "x"' and got[9].late_risk is None
    enc = spark.createDataFrame([(None, 1)], "status string, order_id long").select(events.encode_event("status", "order_id"))
    assert enc.first()[0] == '{"status":null,"order_id":1}'


def test_forecast_rows_and_trend(spark):
    # One series with a clean line y = 2 + 0.5 * step over 60 days, one with a single day.
    start = dt.date(2016, 1, 1)
    demand = [(1, 10, 1, start + dt.timedelta(days=i), int(2 + 0.5 * i)) for i in range(0, 60, 2)]
    demand += [(1, 11, 1, start, 3)]
    dem = spark.createDataFrame(demand, "request_id long, product_id long, retailer_id long, ds date, y long")
    reqs = spark.createDataFrame([(1, [10, 11], [1], "2016-01-01", "2016-12-31", 5)], schemas.FORECAST_REQUESTS)
    elig = forecast.eligible_series(dem)
    assert [r.product_id for r in elig.collect()] == [10]
    horizon = forecast.forecast_horizon(elig, reqs)
    assert horizon.count() == 5
    trend = forecast.forecast_trend(dem, elig, horizon).orderBy("ds").collect()
    seasonal = forecast.forecast_demand(dem, elig, reqs).orderBy("ds").collect()
    assert [r.ds for r in trend] == [r.ds for r in seasonal]
    for t_row, s_row in zip(trend, seasonal):
        assert t_row.item_quantity >= 0 and s_row.item_quantity >= 0
        assert abs(t_row.yhat - s_row.item_quantity) <= 3
    status = {r.request_id: r.status for r in forecast.forecast_status(reqs, elig).collect()}
    assert status == {1: "ok"}


def test_validate_requests(spark):
    reqs = spark.createDataFrame(
        [
            (1, [], [1], "2016-01-01", "2016-02-01", None),
            (2, [1], None, "2016-01-01", "2016-02-01", None),
            (3, [1], [1], None, "2016-02-01", None),
            (4, [1], [1], "2016-01-01", "", None),
            (5, [1], [1], "2016-13-01", "2016-02-01", None),
            (6, [1, 1], [1], "2016/03/01", "2016-02-01", 3),
        ],
        schemas.FORECAST_REQUESTS,
    )
    out = {r.request_id: (r.is_valid, r.reason, r.forecast_duration) for r in forecast.validate_forecast_requests(reqs).collect()}
    assert out == {
        1: (False, "missing product_ids", 7),
        2: (False, "missing retailer_ids", 7),
        3: (False, "missing start_date", 7),
        4: (False, "missing end_date", 7),
        5: (False, "bad date", 7),
        6: (True, None, 3),
    }


def test_seasonal_model_recovers_synthetic_series():
    import numpy as np
    import pandas as pd

    # A made-up series: linear trend plus a 30.5-day sine, 200 daily points.
    d0 = 16800
    days = np.arange(d0, d0 + 200, dtype=float)
    y = 10 + 0.05 * (days - d0) + 3 * np.sin(2 * np.pi * days / 30.5)
    pdf = pd.DataFrame(
        {"request_id": 1, "product_id": 1, "retailer_id": 1, "day": days.astype(int), "y": y,
         "last_day": int(days[-1]), "duration": 10}
    )
    out = forecast.fit_series(pdf)
    truth = 10 + 0.05 * (out.day - d0) + 3 * np.sin(2 * np.pi * out.day / 30.5)
    assert list(out.day) == list(range(d0 + 200, d0 + 210))
    assert np.max(np.abs(out.yhat - truth)) < 0.1
    two = pdf.iloc[[0, 5]].assign(last_day=int(days[5]))
    assert np.allclose(np.diff(forecast.fit_series(two).yhat), (y[5] - y[0]) / 5, rtol=0.05)


def test_kpi_tiles_and_new_keys(spark):
    from stockpulse.operators.keys import new_keys

    row = spark.createDataFrame([(3.456, 12_345_678.9, 10)], "avg_shipping_days double, total_gross_sales double, total_orders long")
    tile = dashboard.kpi_tiles(row).first()
    assert (tile.avg_shipping_days, tile.total_gross_sales_millions, tile.total_orders) == (3.46, 12.35, 10)
    new = spark.createDataFrame([(2,), (3,), (3,)], "product_id long")
    old = spark.createDataFrame([(1,), (2,)], "product_id long")
    assert sorted(r.product_id for r in new_keys(new, old, "product_id").collect()) == [3, 3]
    no_column = spark.createDataFrame([(1,)], "other long")
    assert new_keys(new, no_column, "product_id").count() == 3


def test_fail_fast_decoding(spark):
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError

    msgs = spark.createDataFrame(
        [(0, 0, "1", '{"order_id": 5, "item_quantity": "2"}', dt.datetime(2025, 1, 6))], schemas.ORDER_MESSAGES
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        topic.decoded(msgs, fail_fast=True).collect()
    text_number = msgs.withColumn("msg_value", F.lit('{"order_id": 5, "status": 3}'))
    with pytest.raises((PySparkException, Py4JJavaError)):
        topic.decoded(text_number, fail_fast=True).collect()
    clean = msgs.withColumn("msg_value", F.lit('{"order_id": 5, "status": "CLOSED", "shipping_mode": null}'))
    assert topic.decoded(clean, fail_fast=True).first().status == "CLOSED"
