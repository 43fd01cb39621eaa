"""Decoding and encoding of the JSON order event."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpulse import schemas

# Event fields whose JSON value must be a string.
TEXT_FIELDS = frozenset(f.name for f in schemas.ORDER_EVENT.fields if isinstance(f.dataType, T.StringType))

_PARSE_SCHEMA = T.StructType(
    [T.StructField(f.name, T.VariantType()) if f.name in TEXT_FIELDS else f for f in schemas.ORDER_EVENT.fields]
)


#: What the parser takes beyond JSON by default.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_event(value: Column, fail_fast: bool = False, fields: Collection[str] = tuple(schemas.EVENT_FIELDS)) -> Column:
    """The value parsed once, for ``is_event`` and ``event_field(parsed[0], ...)`` of the
    given ``fields``; others are skipped, which costs far less than reading them.

    A parser stops at the end of the first JSON value, whatever follows. So the text is
    parsed as the first item of an array whose second item holds the text's own hash: only
    one complete JSON object leaves exactly these two.
    """
    seal = F.concat(F.lit(',{"order_id":'), F.xxhash64(value), F.lit("}]"))
    options = _STRICT | {"mode": "FAILFAST" if fail_fast else "PERMISSIVE"}
    schema = T.StructType([f for f in _PARSE_SCHEMA.fields if f.name == "order_id" or f.name in fields])
    return F.from_json(F.concat(F.lit("["), value, seal), T.ArrayType(schema), options)


def is_event(parsed: Column, value: Column) -> Column:
    """True when ``value`` is one complete JSON object, false otherwise; of a repeated key,
    the last value counts."""
    sealed = (F.size(parsed) == 2) & (F.get(parsed, F.lit(1))["order_id"] == F.xxhash64(value))
    return F.coalesce(sealed & F.get(parsed, F.lit(0)).isNotNull(), F.lit(False))


def decode_event(value: Column) -> Column:
    """The struct of the 14 event fields of a value known to be one JSON object.

    Fields are matched by exact name; extra fields are ignored. Number fields parse
    strictly (a quoted number or a fraction in an integer field gives null). Text fields
    parse as variants, so their JSON type survives the parse; take every field through
    ``event_field``, which applies the type rule to them.
    """
    return F.from_json(value, _PARSE_SCHEMA)


def event_field(event: Column, name: str, fail_fast: bool = False) -> Column:
    """Field ``name`` of a ``decode_event`` struct with its event type.

    A missing field, a JSON null or a value of the wrong JSON type gives
    null; text values are kept exactly. With ``fail_fast`` a text field
    holding a number, boolean, object or array fails the query.
    """
    field = event[name]
    if name not in TEXT_FIELDS:
        return field
    kind = F.schema_of_variant(field)
    text = F.when(kind == "STRING", F.variant_get(field, "$", "string"))
    if fail_fast:
        return text.when(kind != "VOID", F.raise_error(F.concat(F.lit(f"{name} is not text: "), kind)))
    return text


def encode_event(*fields: str) -> Column:
    """JSON text of the event fields, writing nulls as ``null``."""
    names = fields or tuple(schemas.EVENT_FIELDS)
    return F.to_json(F.struct(*names), {"ignoreNullFields": "false"})
