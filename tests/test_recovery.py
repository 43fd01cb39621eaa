"""Jobs that stop halfway and go on, and inputs that look almost right."""

import os

from pyspark.sql import functions as F

from stockpulse import jobs, schemas
from stockpulse.functions import dates, events
from stockpulse.plans import dimensions, topic
from stockpulse.sources.export import EXPORT_HEADER, read_export_csv
from stockpulse.sources.tables import read_table


def test_bootstrap_goes_on_after_any_module(spark, odd, tmp_path):
    lines = read_table(spark, odd, "order_lines")
    none = read_table(spark, odd, "load_marks").limit(0)
    whole = {r.module: r.rows_written for r in dimensions.load_dimensions(spark, lines, none, str(tmp_path / "whole")).collect()}
    for i, module in enumerate(dimensions.LOAD_ORDER):
        target = tmp_path / module
        marks = spark.createDataFrame([(m, True) for m in dimensions.LOAD_ORDER[:i]], schemas.LOAD_MARKS)
        # all earlier tables are complete; this one was written, at least in part, but not flagged
        for m in dimensions.LOAD_ORDER[: i + 1]:
            rows = spark.read.parquet(str(tmp_path / "whole" / m))
            (rows.limit(1) if m == module else rows).write.parquet(str(target / m))
        report = {r.module: r.rows_written for r in dimensions.load_dimensions(spark, lines, marks, str(target)).collect()}
        assert report == {m: 0 if k < i else whole[m] for k, m in enumerate(dimensions.LOAD_ORDER)}


def test_registered_jobs_go_on_in_a_lasting_folder(spark, odd, tmp_path):
    first = jobs.replay_orders(spark, odd, str(tmp_path / "replay"))
    assert first.columns == ["seq", "msg_key", *schemas.EVENT_FIELDS] and first.count() > 0
    assert jobs.replay_orders(spark, odd, str(tmp_path / "replay")).count() == 0
    jobs.load_dimensions(spark, odd, str(tmp_path / "dimensions"))
    assert {r.rows_written for r in jobs.load_dimensions(spark, odd, str(tmp_path / "dimensions")).collect()} == {0}


def test_replay_stopped_before_its_position_was_stored(spark, odd, tmp_path):
    lines, sites = read_table(spark, odd, "order_lines"), read_table(spark, odd, "retailer_sites")
    none = spark.createDataFrame([], schemas.REPLAY_STATE)
    due = topic.replay_orders(lines, sites, none)
    # part of the messages got out, and no position was stored
    topic.replay_messages(due.where("seq % 3 <> 0 and seq < 500")).write.parquet(str(tmp_path / "records/from=1"))
    last = topic.publish_replay(spark, lines, sites, none, str(tmp_path))
    sent = spark.read.parquet(str(tmp_path / "records"))
    assert sent.agg(F.count("seq"), F.count_distinct("seq"), F.max("seq")).first() == (last, last, last)
    state = topic.replay_position(spark, none, str(tmp_path))
    assert topic.publish_replay(spark, lines, sites, state, str(tmp_path)) == last
    assert spark.read.parquet(str(tmp_path / "records")).count() == last


def test_export_columns_are_found_by_name(spark, tmp_path):
    # an invented line, with columns that the table lacks and in another order
    header = ["Benefit per order", *reversed(EXPORT_HEADER.values()), "Product Image"]
    values = {"Delivery Status": "Late delivery", "Order Id": "77", "Customer Zipcode": "725", "Order Item Quantity": "many"}
    (tmp_path / "export.csv").write_text(",".join(header) + "\n" + ",".join(values.get(h, "91.25" if h == header[0] else "") for h in header) + "\n")
    row = read_export_csv(spark, str(tmp_path / "export.csv")).first()
    assert (row.delivery_status, row.order_id, row.customer_zipcode, row.order_item_quantity) == ("Late delivery", 77, 725.0, None)


def test_only_one_complete_json_object_counts(spark):
    good = ['{"order_id":1}', ' {"a":{"b":[1,"}"]}}\n', "{}"]
    bad = ['{"order_id":1}{"order_id":2}', '{"order_id":1} junk}', "{'order_id': 5}", '{"a":1},{"b":2}', '{"a":1}]', '{"a":1', "[1]", "1", "null", "", None, '{"order_id":5},17', '{"order_id":5},{"order_id":17}', '{"order_id":NaN}']
    parsed = events.parse_event(F.col("v"))
    rows = spark.createDataFrame([(v,) for v in good + bad], "v string").select("v", events.is_event(parsed, F.col("v")).alias("ok")).collect()
    assert {r.v for r in rows if r.ok} == set(good)


def test_dates_end_where_the_text_ends(spark):
    row = spark.createDataFrame([("1/2/2017 3:04", "2017/01/02 03:04", "2017-01-02")], "a string, b string, c string")
    parse = lambda end: [f(F.concat(c, F.lit(end))) for f, c in ((dates.export_timestamp, "a"), (dates.event_timestamp, "b"), (dates.request_date, "c"))]
    assert None not in row.select(*parse("")).first() and set(row.select(*parse("\n")).first()) == {None}
