"""Strict validation and re-serialisation of JSON Lines, run in Arrow batches on the executors.

A line is blank when nothing but Unicode white space remains after stripping;
blank lines are skipped. Other lines must be one JSON value (any value,
scalars and arrays included) with optional outer JSON white space. NaN,
Infinity and -Infinity are accepted, and a repeated member name keeps its
last value at the first name's position. Valid values are re-serialised with
", " and ": " separators, members in input order, non-ASCII escaped as
\\uXXXX, integers as written and other numbers in shortest round-trip form.

This is the one Python UDF of the package: neither ``from_json`` (which needs
a schema and is lenient) nor ``try_parse_json`` (which ignores trailing text
and rejects NaN and repeated names) has these semantics.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tidewater.workspace import ship_with_udfs

ship_with_udfs(__name__)

BLANK, VALID, REJECTED = "blank", "valid", "rejected"
INVALID_UTF8 = "line is not valid UTF-8"

MEMBER_TYPE = StructType([StructField("name", StringType()), StructField("kind", StringType())])
RESULT_TYPE = StructType(
    [
        StructField("status", StringType()),
        StructField("value", StringType()),
        StructField("error", StringType()),
        StructField("members", ArrayType(MEMBER_TYPE)),
    ]
)


def json_kind(value) -> str:
    """The JSON kind of a decoded value: object, array, string, integer, number, boolean or null."""
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "integer"
    if isinstance(value, float):
        return "number"
    if isinstance(value, str):
        return "string"
    if isinstance(value, list):
        return "array"
    return "object"


def readable(name: str) -> str:
    """``name`` with lone surrogates, which no UTF-8 text can hold, written as escapes."""
    return name.encode("utf-8", "backslashreplace").decode("utf-8")


def check_line(line: str | None) -> tuple[str, str | None, str | None, list | None]:
    """``(status, value, error, members)`` of one line; members only for object values."""
    if line is None:
        return REJECTED, None, INVALID_UTF8, None
    if not line.strip():
        return BLANK, None, None, None
    try:
        value = json.loads(line)
    except json.JSONDecodeError as e:
        return REJECTED, None, f"{e.msg}: line 1 column {e.colno} (char {e.pos})", None
    except RecursionError:
        return REJECTED, None, "nesting too deep", None
    members = [{"name": readable(k), "kind": json_kind(v)} for k, v in value.items()] if isinstance(value, dict) else None
    return VALID, json.dumps(value), None, members


def _check_batch(lines: pd.Series) -> pd.DataFrame:
    sys.set_int_max_str_digits(0)  # integers of any length are valid JSON
    rows = [check_line(line) for line in lines]
    return pd.DataFrame(rows, columns=["status", "value", "error", "members"])


def check_json_line(line: Column) -> Column:
    """Struct ``(status, value, error, members)`` for each line.

    Lines that are not valid UTF-8 are rejected without reaching Python: the
    argument itself is guarded, since a ``when`` around the call would still
    send every row to the UDF.
    """
    guarded = F.when(F.is_valid_utf8(line), line)
    return F.pandas_udf(_check_batch, RESULT_TYPE)(guarded)
