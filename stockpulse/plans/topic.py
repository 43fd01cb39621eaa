"""Jobs over the order topic: redelivery collapse, decoding, rejects, checks
and the replay that produces the topic from the raw export."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpulse import schemas
from stockpulse.functions import dates, events
from stockpulse.operators.keys import new_keys, number_rows
from stockpulse.operators.dedup import distinct_lines
from stockpulse.plans.lines import CUSTOMER_ADDRESS, ORDER_EVENTS_SQL, PARSED_LINES_SQL, order_events, readable_dates, with_retailer
from stockpulse.sources.tables import read_if_written
from stockpulse.sources.topic import KafkaTopic

POSITION = ["topic_partition", "msg_offset"]


RECORD = ["topic_partition", "msg_offset", "msg_key", "msg_value", "arrival_ts"]


def dedup_redeliveries(messages: DataFrame) -> DataFrame:
    """One row per (partition, offset) with the number of copies received.

    Copies of a record are equal in every column, so grouping on the whole
    record is grouping on its position; with only a count to keep this is a
    hash aggregation with a map-side partial count.
    """
    return messages.groupBy(*RECORD).agg(F.count(F.lit(1)).alias("copies"))


def once_per_record(messages: DataFrame) -> DataFrame:
    """Drop redelivered copies (equal in every column) of a record.

    A whole-row ``distinct`` plans as a hash aggregation that removes copies
    on each mapper before the shuffle.
    """
    return messages.select(*RECORD).distinct()


def decoded(records: DataFrame, fail_fast: bool = False, fields: Sequence[str] = tuple(schemas.EVENT_FIELDS)) -> DataFrame:
    """Records with ``is_valid`` (value is one JSON object) and the event's ``fields``.

    The value is parsed inside a generator (``inline`` of a one-element
    array), and the fields are typed inside a second one. Filters on the decoded
    fields, which Catalyst would otherwise push below the projection by
    substituting the whole decoding into every predicate, stay above the
    generators, so each record is parsed and each field typed once however many
    predicates later queries add. With ``fail_fast`` the query fails on a value that
    does not decode cleanly, or on such a field if the query uses it.
    """
    value = F.col("msg_value")
    parsed = _once(records, events.parse_event(value, fail_fast, fields).alias("_parsed"))
    is_valid = events.is_event(F.col("_parsed"), value)
    event = F.when(is_valid, F.get("_parsed", F.lit(0)))
    typed = [is_valid.alias("is_valid"), *[events.event_field(event, f, fail_fast).alias(f) for f in fields]]
    return parsed.select(*records.columns, *typed) if fail_fast else _once(parsed, *typed).drop("_parsed")


def _once(rows: DataFrame, *columns: Column) -> DataFrame:
    """``rows`` with further columns that are computed once a row, whatever is filtered later."""
    return rows.select(*rows.columns, F.inline(F.array(F.struct(*columns))))


def drain_topic(messages: DataFrame) -> DataFrame:
    """Every record once, decoded, with ``is_valid`` false for rejects."""
    return decoded(once_per_record(messages)).select(
        *POSITION, "msg_key", "arrival_ts", "is_valid", *schemas.EVENT_FIELDS
    )


def decode_orders(messages: DataFrame, fields: Sequence[str] = tuple(schemas.EVENT_FIELDS)) -> DataFrame:
    """Typed order events of the records whose value is one JSON object.

    Redelivered copies are dropped after decoding, so that only the ``fields``
    asked for are parsed and shuffled, and not the JSON text.
    """
    return decoded(messages, fields=fields).where(F.col("is_valid")).select(*POSITION, "arrival_ts", *fields).distinct()


def order_rejects(messages: DataFrame) -> DataFrame:
    """Records whose value is null or not one JSON object, with the reason."""
    reason = F.when(F.col("msg_value").isNull(), "null value").otherwise("malformed json")
    rejects = once_per_record(decoded(messages).where(~F.col("is_valid")))
    return rejects.select(*POSITION, "msg_key", "msg_value", reason.alias("reason"))


def message_keys_check(messages: DataFrame) -> DataFrame:
    """Valid events whose key is not the day number of their order date."""
    ev = decoded(once_per_record(messages)).where(F.col("is_valid"))
    expected = dates.day_number(dates.event_timestamp(F.col("order_date"))).cast("string")
    out = ev.select(*POSITION, "msg_key", "order_date", expected.alias("expected_key"))
    return out.where(F.col("expected_key").isNull() | (F.col("msg_key") != F.col("expected_key")))


def new_products(messages: DataFrame, product_catalog: DataFrame) -> DataFrame:
    """Product ids on the topic that the catalogue lacks, with event counts.

    Counting happens before the anti join, so a product holding a large
    share of the events is reduced map-side to one row per task.
    """
    counts = (
        decode_orders(messages)
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n_events"))
    )
    return new_keys(counts, product_catalog, "product_id")


#: A message in a folder, and the name of the Kafka header with its number.
SENT = T.StructType([T.StructField("seq", T.LongType()), T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])
SEQ_HEADER = "seq"

REPLAY_COLUMNS = ["seq", "msg_key", *schemas.EVENT_FIELDS]


def replay_orders(order_lines: DataFrame, retailer_sites: DataFrame, replay_state: DataFrame) -> DataFrame:
    """The events still to send, numbered in replay order.

    Events are the valid export lines (``order_events``), numbered 1, 2, ...
    by order date then ``pos``; those at or below the position already sent
    (``replay_state.num_sent``, 0 when empty) are skipped. The key is the
    day number of the order date.
    """
    ev = order_events(order_lines, retailer_sites)
    numbered = number_rows(ev, ["order_date", "pos"], "seq")
    sent = replay_state.select(F.coalesce(F.max("num_sent"), F.lit(0).cast("long"))).scalar()
    return numbered.where(F.col("seq") > sent).select(
        "seq", F.col("_order_day").cast("string").alias("msg_key"), *schemas.EVENT_FIELDS
    )


def replay_messages(replayed: DataFrame) -> DataFrame:
    """Key/value records of replayed events: JSON values with nulls kept."""
    return replayed.select(
        "seq", F.col("msg_key").alias("key"), events.encode_event().alias("value")
    )


def json_roundtrip(event_rows: DataFrame) -> DataFrame:
    """Order events encoded as topic values and decoded back, by ``pos``.

    The codec the replay writes and the stream reads, applied to every event
    in one projection; the result equals the input's 14 fields exactly
    (nulls, texts with quotes or accents, numbers) when the two agree.
    """
    value = events.encode_event()
    decoded_value = event_rows.select("pos", events.decode_event(value).alias("_e"))
    return decoded_value.select("pos", *[events.event_field(F.col("_e"), f).alias(f) for f in schemas.EVENT_FIELDS])


def sent_numbers(spark: SparkSession, out_dir: str, kafka: KafkaTopic | None = None) -> DataFrame:
    """``seq`` of every message that the topic holds. A message carries its number: on
    Kafka as a header, in a folder as a column."""
    if kafka is not None:
        number = F.filter("headers", lambda h: h["key"] == SEQ_HEADER)[0]["value"].cast("string").cast("long")
        messages = spark.read.format("kafka").options(**kafka.options("earliest", "latest"), includeHeaders="true").load()
        return messages.select(number.alias("seq"))
    sent = read_if_written(spark, os.path.join(out_dir, "records"), SENT)
    return spark.createDataFrame([], SENT).select("seq") if sent is None else sent.select("seq")


def publish_replay(
    spark: SparkSession,
    order_lines: DataFrame,
    retailer_sites: DataFrame,
    replay_state: DataFrame,
    out_dir: str,
    kafka: KafkaTopic | None = None,
) -> int:
    """Send the events not yet sent and persist the new replay position.

    Records go to Kafka (key = day number, value = event JSON with nulls
    written) or, without a topic, to ``out_dir/records/from=N`` where N is
    the first sequence number of this run. The position is written to
    ``out_dir/replay_state`` only after the records are, so a run that stops in between
    leaves messages above the position. The next run finds them by the numbers they
    carry and sends only what is missing: no event is lost or sent twice. Lines that
    cannot be sent (unreadable dates, no retailer for the address) are written to
    ``out_dir/quarantine``. Returns the new position (the largest sequence number sent).
    Read the position back with ``max(num_sent)`` over ``out_dir/replay_state``.
    """
    sent = replay_state.select(F.coalesce(F.max("num_sent"), F.lit(0).cast("long"))).first()[0]
    due = replay_orders(order_lines, retailer_sites, replay_state)
    found = sent_numbers(spark, out_dir, kafka).where(F.col("seq") > sent)
    records = replay_messages(due.join(found, "seq", "left_anti"))
    if kafka is not None:
        opts = {"kafka.bootstrap.servers": kafka.bootstrap_servers, "topic": kafka.topic, **kafka.extra}
        header = F.struct(F.lit(SEQ_HEADER).alias("key"), F.col("seq").cast("string").cast("binary").alias("value"))
        records.select("key", "value", F.array(header).alias("headers")).write.format("kafka").options(**opts).save()
    else:
        records.write.mode("append").parquet(os.path.join(out_dir, "records", f"from={sent + 1}"))
    last = due.select(F.max("seq")).first()[0] or sent
    # The position only grows: each run appends its end position and readers
    # take the largest, so no earlier state is ever rewritten.
    state = spark.createDataFrame([(1, int(last))], schemas.REPLAY_STATE)
    state.write.mode("append").parquet(os.path.join(out_dir, "replay_state"))
    unsendable = lines_quarantine(order_lines, retailer_sites)
    unsendable.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine", f"from={sent + 1}"))
    return int(last)


def replay_position(spark: SparkSession, replay_state: DataFrame, out_dir: str) -> DataFrame:
    """One row with the position reached: the largest of ``replay_state`` and of what
    earlier runs stored in ``out_dir``, 0 if there is none."""
    stored = read_if_written(spark, os.path.join(out_dir, "replay_state"), schemas.REPLAY_STATE)
    known = replay_state if stored is None else replay_state.unionByName(stored)
    return known.agg(F.coalesce(F.max("num_sent"), F.lit(0).cast("long")).alias("num_sent"))


def read_replay(spark: SparkSession, out_dir: str, after: int) -> DataFrame:
    """The records that the run starting after position ``after`` wrote, decoded."""
    sent = spark.read.parquet(os.path.join(out_dir, "records", f"from={after + 1}"))
    read = sent.select("seq", F.col("key").alias("msg_key"), events.decode_event(F.col("value")).alias("_e"))
    return read.select("seq", "msg_key", *[events.event_field(F.col("_e"), f).alias(f) for f in schemas.EVENT_FIELDS])


def lines_quarantine(order_lines: DataFrame, retailer_sites: DataFrame) -> DataFrame:
    """Lines that cannot become events: unreadable dates or unknown address."""
    parsed = with_retailer(
        readable_dates(distinct_lines(order_lines, ["order_date", "shipping_date", *CUSTOMER_ADDRESS])), retailer_sites
    )
    reason = (
        F.when(F.col("_order_ts").isNull(), "bad order_date")
        .when(F.col("_ship_ts").isNull(), "bad shipping_date")
        .when(F.col("retailer_id").isNull(), "no retailer")
    )
    return parsed.select("pos", reason.alias("reason")).where(F.col("reason").isNotNull())


# --- SQL statements of the same results (DuckDB dialect), used as test oracles.

RECORDS_SQL = "select distinct on (topic_partition, msg_offset) * from order_messages"

_TEXT_FIELDS = ["transaction_type", "delivery_status", "order_date", "status", "shipping_data", "shipping_mode"]


def _field_sql(name: str, kind: str) -> str:
    path = f"'$.{name}'"
    if name in _TEXT_FIELDS:
        return f"case when json_type(msg_value, {path}) = 'VARCHAR' then json_extract_string(msg_value, {path}) end as {name}"
    return (
        f"case when json_type(msg_value, {path}) in ('UBIGINT', 'BIGINT') "
        f"then cast(json_extract(msg_value, {path}) as {kind}) end as {name}"
    )


_KINDS = {f.name: ("bigint" if f.dataType.typeName() == "long" else "int") for f in schemas.ORDER_EVENT.fields}

DECODED_SQL = f"""
with rec as ({RECORDS_SQL}),
obj as (
  select * from rec
  where (case when json_valid(msg_value) then json_type(msg_value) end) = 'OBJECT'
)
select topic_partition, msg_offset, msg_key, msg_value, arrival_ts, true as is_valid,
       {", ".join(_field_sql(n, _KINDS[n]) for n in schemas.EVENT_FIELDS)}
from obj
union all
select topic_partition, msg_offset, msg_key, msg_value, arrival_ts, false,
       {", ".join(f"null as {n}" for n in schemas.EVENT_FIELDS)}
from rec
where (topic_partition, msg_offset) not in (select (topic_partition, msg_offset) from obj)
"""

_FIELDS = ", ".join(schemas.EVENT_FIELDS)

DECODE_ORDERS_SQL = f"""
select topic_partition, msg_offset, arrival_ts, {_FIELDS}
from ({DECODED_SQL}) where is_valid
"""

DRAIN_TOPIC_SQL = f"""
select topic_partition, msg_offset, msg_key, arrival_ts, is_valid, {_FIELDS}
from ({DECODED_SQL})
"""

ORDER_REJECTS_SQL = f"""
select topic_partition, msg_offset, msg_key, msg_value,
       case when msg_value is null then 'null value' else 'malformed json' end as reason
from ({DECODED_SQL}) where not is_valid
"""

DEDUP_REDELIVERIES_SQL = """
select topic_partition, msg_offset, any_value(msg_key) as msg_key, any_value(msg_value) as msg_value,
       any_value(arrival_ts) as arrival_ts, count(*) as copies
from order_messages group by topic_partition, msg_offset
"""

MESSAGE_KEYS_CHECK_SQL = f"""
with d as (
  select topic_partition, msg_offset, msg_key, order_date,
         cast(datediff('day', date '1970-01-01', cast(
           case when regexp_full_match(order_date, '\\d{{4}}/\\d{{2}}/\\d{{2}} \\d{{2}}:\\d{{2}}')
                then try_strptime(order_date, '%Y/%m/%d %H:%M') end as date)) as varchar) as expected_key
  from ({DECODED_SQL}) where is_valid
)
select * from d where expected_key is null or msg_key <> expected_key
"""

NEW_PRODUCTS_SQL = f"""
select product_id, count(*) as n_events
from ({DECODE_ORDERS_SQL})
where product_id is not null and product_id not in (select product_id from product_catalog)
group by product_id
"""

REPLAY_ORDERS_SQL = f"""
with ev as ({ORDER_EVENTS_SQL}),
numbered as (select row_number() over (order by order_date, pos) as seq, * from ev)
select seq, cast(datediff('day', date '1970-01-01', cast(strptime(order_date, '%Y/%m/%d %H:%M') as date)) as varchar) as msg_key,
       {_FIELDS}
from numbered
where seq > (select coalesce(max(num_sent), 0) from replay_state)
"""

LINES_QUARANTINE_SQL = f"""
with sites as (
  select retailer_country, retailer_state, retailer_city, min(retailer_id) as retailer_id
  from retailer_sites group by all
),
p as (
  select l.pos, l.order_ts, l.ship_ts, s.retailer_id
  from ({PARSED_LINES_SQL}) l
  left join sites s
    on l.customer_city = s.retailer_city and l.customer_state = s.retailer_state
   and l.customer_country = s.retailer_country
)
select pos, case when order_ts is null then 'bad order_date' when ship_ts is null then 'bad shipping_date'
                 else 'no retailer' end as reason
from p where order_ts is null or ship_ts is null or retailer_id is null
"""

# The round trip returns the events unchanged.
JSON_ROUNDTRIP_SQL = ORDER_EVENTS_SQL
