"""The forecast's backtest and the replenishment plan: their exact parts equal SQL, and the
forecast follows the days it was given and nothing else."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockpulse import jobs, schemas
from stockpulse.plans import forecast, planning
from tests.oracle import duck, rows_equal


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_backtest_covers_every_held_out_day(spark, request, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    out = jobs.forecast_backtest(spark, data_dir, str(tmp_path))
    exact = ["product_id", "retailer_id", "ds", "train_days", "actual"]
    assert out.columns == [*exact, "predicted", "abs_error"]
    rows = out.collect()
    rows_equal([tuple(r[c] for c in exact) for r in rows], duck(data_dir).execute(planning.BACKTEST_DAYS_SQL).fetchall())
    assert all(r.predicted >= 0 and r.abs_error == abs(r.actual - r.predicted) for r in rows)
    error = spark.read.parquet(str(tmp_path / "error")).first()
    assert error.days == len(rows) and error.mean_abs_error == pytest.approx(np.mean([r.abs_error for r in rows]))


EPOCH = dt.date(1970, 1, 1)


def _series(spark, units):
    rows = [(1, 2, day, u) for day, u in enumerate(units)]
    return spark.createDataFrame(rows, "product_id long, retailer_id long, d int, y long").select(
        "product_id", "retailer_id", F.date_from_unix_date("d").alias("ds"), "y"
    )


def test_held_out_days_do_not_reach_the_model(spark):
    grows = [2 * d for d in range(30)]
    plain = planning.forecast_backtest(_series(spark, grows)).orderBy("ds").collect()
    changed = planning.forecast_backtest(_series(spark, grows[:23] + [900] * 7)).orderBy("ds").collect()
    assert [r.predicted for r in plain] == [r.predicted for r in changed] and {r.train_days for r in plain} == {23}
    assert {r.actual for r in changed} == {900}
    # and the model does follow the days it sees
    assert max(r.abs_error for r in plain) <= 5
    assert planning.forecast_backtest(_series(spark, [4] * 8)).count() == 0


def test_series_reach_the_model_in_batches(spark):
    lengths = {1: 1, 2: 8, 3: 9, 4: 30}
    demand = spark.createDataFrame([(p, 5, d, 3) for p, n in lengths.items() for d in range(n)], "product_id long, retailer_id long, d int, y long")
    tested = planning.forecast_backtest(demand.select("product_id", "retailer_id", F.date_from_unix_date("d").alias("ds"), "y"))
    assert "FlatMapGroupsInPandas" not in tested._jdf.queryExecution().executedPlan().toString()
    assert {(r.product_id, r.train_days) for r in tested.collect()} == {(3, 2), (4, 23)} and tested.count() == 14
    error = planning.forecast_error(tested)
    assert "FlatMapGroupsInPandas" not in error._jdf.queryExecution().executedPlan().toString()
    assert (error.first().days, error.first().mean_actual) == (14, 3)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_stock_plan_agrees_with_stock_and_demand(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    plan = jobs.stock_plan(spark, data_dir)
    stock = jobs.inventory_balance(spark, data_dir)
    rows_equal([tuple(r) for r in plan.select(*stock.columns).collect()], [tuple(r) for r in stock.collect()])
    days = {}
    for r in planning.pair_demand(jobs.daily_aggregates(spark, data_dir)).orderBy("ds").collect():
        days.setdefault((r.product_id, r.retailer_id), []).append(((r.ds - EPOCH).days, r.y))
    for r in plan.collect():
        history = days.get((r.product_id, r.retailer_id), [])
        if len(history) < 2:
            assert r.forecast_units is None and r.projected_quantity == r.quantity_on_hand
        else:
            day, units = zip(*history)
            ahead = forecast.predict(day, units, day[-1] + np.arange(1, 8))
            assert r.forecast_units == sum(int(max(u, 0)) for u in ahead)
            assert r.projected_quantity == max(r.quantity_on_hand - r.forecast_units, 0)
        assert r.needs_reorder == (r.projected_quantity <= r.reorder_level)


def test_orders_without_status_reduce_stock_but_are_no_demand(spark):
    events = spark.createDataFrame(
        [(3, 1, 1, "A", "2017/01/01 10:00"), (4, 1, 1, None, "2017/01/02 10:00"), (5, 1, 9, "A", "2017/01/03 10:00"), (6, 1, 1, "A", "2017/02/30 10:00"), (None, 1, 1, "A", "2017/01/05 10:00")],
        "item_quantity int, product_id long, retailer_id long, status string, order_date string",
    )
    catalog = spark.createDataFrame([(1, "x", "y", None)], schemas.PRODUCT_CATALOG)
    sites = spark.createDataFrame([(1, "n", "c", "s", "t")], schemas.RETAILER_SITES)
    by_day = planning.ordered_by_day(events, catalog, sites)
    assert sorted((r.retailer_id, str(r.ds), r.units) for r in by_day.collect()) == [(1, "2017-01-01", 3), (1, "None", 10), (9, "None", 5)]
    stock = spark.createDataFrame([(1, 1, 20, 7), (1, 9, 4, 1)], schemas.STOCK_SNAPSHOT)
    plan = {r.retailer_id: r for r in planning.stock_plan(by_day, stock).collect()}
    assert (plan[1].quantity_on_hand, plan[1].forecast_units, plan[1].needs_reorder) == (7, None, True)
    assert (plan[9].quantity_on_hand, plan[9].projected_quantity) == (0, 0)
