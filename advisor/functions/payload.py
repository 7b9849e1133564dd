"""Decoding notification values.

A value is UTF-8 JSON naming the request and the client:
``{"id": <request id>, "client_id": <client id>}``.  Decoding is permissive
and case-sensitive: other keys are ignored, and a field that is missing,
null, a string (``"5"``), a float (``5.0``) or outside the 64-bit range
becomes NULL.  Anything that is not one JSON object (empty, cut off, plain
text, an array) gives NULL for both fields.

Most values are plain: written by ``format_payload`` or by PostgreSQL's
``json_build_object`` from two numbers.  A pattern tells them apart, and their
numbers are cut out of the text in a fraction of the JSON parser's time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from advisor.config import PAYLOAD_SCHEMA

_NUMBER = "(0|-?[1-9][0-9]{0,17})"
PLAIN = rf'\A\{{"id" ?: ?{_NUMBER}, ?"client_id" ?: ?{_NUMBER}\}}\z'


def value_text(value: Column) -> Column:
    """The value bytes decoded as UTF-8 text."""
    return value.cast("string")


def _sole_object(value: Column, use) -> Column:
    """``use`` of the fields of a value that is exactly one JSON object; NULL for any other value.

    The parser stops at the end of the first object.  The value is therefore
    read as the first element of an array with a known last one: text after
    the object breaks the array or adds elements to it.
    """
    framed = F.concat(F.lit("["), value.cast("string"), F.lit(',{"_end":1}]'))
    fields = StructType([*PAYLOAD_SCHEMA.fields, StructField("_end", IntegerType())])
    parsed = F.from_json(framed, ArrayType(fields), {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    sole = lambda x: (F.size(x) == 2) & F.get(x, F.lit(0)).isNotNull() & (F.get(x, F.lit(1))["_end"] == 1)
    return F.get(F.transform(F.array(parsed), lambda x: F.when(sole(x), use(F.get(x, F.lit(0))))), F.lit(0))


def decode_payload(value: Column) -> Column:
    """Struct<id bigint, client_id bigint> parsed from a binary or string value."""
    return _sole_object(value, lambda x: F.struct(*[x[f.name].alias(f.name) for f in PAYLOAD_SCHEMA.fields]))


def is_plain(value: Column) -> Column:
    """True when the value is an object of the two ids alone, both whole numbers (never NULL)."""
    return F.coalesce(value_text(value).rlike(PLAIN), F.lit(False))


def plain_payload(value: Column) -> Column:
    """What ``decode_payload`` gives for a plain value; NULL for any other value."""
    text = value_text(value)
    request_id = F.substring_index(F.substring_index(text, ",", 1), ":", -1)
    client_id = F.substring_index(F.substring_index(text, ":", -1), "}", 1)
    return F.when(is_plain(value), F.struct(request_id.cast("bigint").alias("id"), client_id.cast("bigint").alias("client_id")))


def is_json_object(text: Column) -> Column:
    """True when the text holds exactly one JSON object (white space around it allowed)."""
    return F.coalesce(_sole_object(text, lambda x: F.lit(True)), F.lit(False))


def reject_reason(value: Column, request_id: Column) -> Column:
    """Why a message without a request id is rejected; NULL for messages that have one."""
    text = value.cast("string")
    return (F.when(request_id.isNotNull(), F.lit(None).cast("string"))
            .when(value.isNull(), F.lit("no_value"))
            .when(~is_json_object(text), F.lit("not_json"))
            .otherwise(F.lit("no_id")))


def format_payload(request_id: Column, client_id: Column) -> Column:
    """The JSON text ``{"id":<id>,"client_id":<client_id>}`` with plain decimal numbers and no spaces."""
    return F.concat(F.lit('{"id":'), request_id.cast("string"), F.lit(',"client_id":'),
                    client_id.cast("string"), F.lit("}"))
