"""Decoding message payloads: bytes to text to typed structs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

CORRUPT_FIELD = "_corrupt_record"


def payload_text(value: Column) -> Column:
    """The payload as text, null when the bytes are not valid UTF-8 (such payloads are not JSON)."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def readable_text(value: Column) -> Column:
    """The payload as text for display: invalid UTF-8 sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def _fitting_kinds(kind: DataType) -> str | None:
    """Pattern of the JSON kinds that fit a field of type ``kind``; None where the JSON reader checks it itself."""
    if isinstance(kind, (DecimalType, DoubleType, FloatType)):
        return "BIGINT|DECIMAL.*|FLOAT|DOUBLE"
    return "STRING" if isinstance(kind, (TimestampType, TimestampNTZType, DateType)) else None


def _repeats_a_name(text: Column, fields: list[StructField]) -> Column:
    """Whether the name of one of ``fields`` may be given twice in ``text``: it is written there twice."""
    twice = F.lit(False)
    for f in fields:
        name = F.lit(f.name)
        twice = twice | (F.call_function("locate", name, text, F.call_function("locate", name, text) + 1) > 0)
    return twice


def _misfit(value: Column, kind: DataType) -> Column:
    """Whether ``value``, a variant, is of a JSON kind that a field of type ``kind`` does not take. No value and null always fit."""
    if isinstance(kind, IntegralType):
        wrong = (F.schema_of_variant(value) != "BIGINT") | F.try_variant_get(value, "$", kind.simpleString()).isNull()
    elif isinstance(kind, BooleanType):
        wrong = F.schema_of_variant(value) != "BOOLEAN"
    elif isinstance(kind, ArrayType):
        wrong = ~F.schema_of_variant(value).startswith("ARRAY")
    elif isinstance(kind, (StructType, MapType)):
        wrong = ~F.schema_of_variant(value).startswith("OBJECT")
    else:
        wrong = F.lit(False)
    return value.isNotNull() & ~F.is_variant_null(value) & wrong


def _decoded(value: Column, schema: str) -> Column:
    """Struct of the payload's fields and ``_corrupt_record``, the text of a payload that did not parse cleanly.

    The JSON reader takes quoted decimals for numbers and bare numbers for times. Fields of these types are
    read as variants, which keep the two apart; this costs time, so other fields are read directly. Of a name
    that is given twice the JSON reader keeps the last value that fits, not the last one; payloads that may
    repeat a name are therefore parsed a second time, to see whether the last value fits.
    """
    fields = schema_of(schema).fields
    kinds = {f.name: _fitting_kinds(f.dataType) for f in fields}
    read = StructType([StructField(f.name, VariantType() if kinds[f.name] else f.dataType) for f in fields])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD}
    text = payload_text(value)
    parsed = F.from_json(text, read.add(CORRUPT_FIELD, StringType()), options)

    last = F.from_json(text, StructType([StructField(f.name, VariantType()) for f in fields]))

    def checked(overrule: bool) -> Column:
        columns, misfit = [], F.lit(False)
        for f in fields:
            member = parsed[f.name]
            if kinds[f.name]:
                fits = F.schema_of_variant(member).rlike(f"^(?:{kinds[f.name]})$")
                given = member.isNotNull() & ~F.is_variant_null(member)
                member = F.when(fits, F.try_variant_get(member, "$", f.dataType.simpleString()))
                misfit = misfit | (given & member.isNull())
            elif overrule:
                overruled = F.coalesce(_misfit(last[f.name], f.dataType), F.lit(False))
                member = F.when(~overruled, member)
                misfit = misfit | overruled
            columns.append(member.alias(f.name))
        corrupt = F.coalesce(parsed[CORRUPT_FIELD], F.when(misfit, text))
        return F.when(parsed.isNotNull(), F.struct(*columns, corrupt.alias(CORRUPT_FIELD)))

    return F.when(_repeats_a_name(text, fields), checked(True)).otherwise(checked(False) if any(kinds.values()) else parsed)


def decode_json(value: Column, schema: str) -> Column:
    """Struct of the payload parsed by the DDL ``schema``, leniently, one struct per message.

    A payload that is not a JSON object gives a struct of nulls; a member that
    does not fit its type, such as a quoted number, nulls only that field;
    unknown members are ignored; of a repeated name the last value counts;
    single quotes are accepted and text after the first object is ignored.
    """
    return _decoded(value, schema)


def decode_json_checked(value: Column, schema: str) -> Column:
    """Like :func:`decode_json`, for callers that read the ``_corrupt_record`` field: the text of any payload
    that did not parse cleanly (not an object, or a member of the wrong type)."""
    return _decoded(value, schema)


def schema_fields(schema: str) -> str:
    """The field list of a DDL schema, accepting both ``a INT, b STRING`` and ``STRUCT<a:INT,b:STRING>``."""
    s = schema.strip()
    if s.upper().startswith("STRUCT<") and s.endswith(">"):
        return s[len("STRUCT<"):-1]
    return s


def schema_of(ddl: str) -> StructType:
    """The StructType of a DDL schema string (either ``a INT, ...`` or ``STRUCT<a:INT,...>``)."""
    return StructType.fromDDL(schema_fields(ddl))
