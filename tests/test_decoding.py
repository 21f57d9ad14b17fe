"""Decoding of single payloads by type, and the choice of the reader by a configuration."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidewater.functions.records import CORRUPT_FIELD, decode_json, decode_json_checked
from tidewater.sources.configs import SourceConfig
from tidewater.sources.topics import ENVELOPE_SCHEMA, read_topic

SCHEMA = "n INT, d DECIMAL(10,2), t TIMESTAMP, s STRING"
NOTHING = (None, None, None, None)
CASES = [
    # payload, decoded fields, whether it parsed cleanly
    ('{"n":5,"d":12.5,"s":"x","more":1}', (5, Decimal("12.50"), None, "x"), True),
    ('{"n":"5","s":"x"}', (None, None, None, "x"), False),
    ('{"d":"12.50","n":1}', (1, None, None, None), False),
    ('{"d":7}', (None, Decimal("7.00"), None, None), True),
    ('{"t":5,"n":1}', (1, None, None, None), False),
    ('{"t":"2026-03-02T01:02:03.5Z"}', (None, None, datetime(2026, 3, 2, 1, 2, 3, 500_000), None), True),
    ('{"n":99999999999}', NOTHING, False),
    ('{"s":{"a":1}}', (None, None, None, '{"a":1}'), True),
    ('{"d":null,"t":null}', NOTHING, True),
    ("{'n':3} tail", (3, None, None, None), True),
    ('{"d":1,"d":"x"}', NOTHING, False),
    ("[1]", NOTHING, False),
    ('{"n":1', NOTHING, False),
]


def test_fields_take_only_values_of_their_type(spark):
    payloads = spark.createDataFrame([(p,) for p, _, _ in CASES], "p STRING").coalesce(1).select("p", F.encode("p", "UTF-8").alias("v"))
    rows = payloads.select("p", decode_json(F.col("v"), SCHEMA).alias("d"), decode_json_checked(F.col("v"), SCHEMA).alias("c")).collect()
    got = {r.p: (tuple(r.d)[:4], r.c[CORRUPT_FIELD] is None) for r in rows}
    assert got == {p: (fields, clean) for p, fields, clean in CASES}


def test_source_type_picks_the_reader(spark, tmp_path):
    path = str(tmp_path / "archive")
    spark.createDataFrame([], ENVELOPE_SCHEMA).write.parquet(path)
    assert read_topic(spark, SourceConfig("a", "archive", path, "topic", "earliest", "n INT")).count() == 0
    with pytest.raises(ValueError, match="unknown source_type"):
        read_topic(spark, SourceConfig("a", "files", path, "topic", "earliest", "n INT"))


@pytest.mark.parametrize(
    ("kind", "good", "bad"),
    [
        ("INT", "2", ['"x"', "1.5", "3000000000", "[1]", "true", "null"]),
        ("BOOLEAN", "true", ['"x"', "1", "null"]),
        ("STRING", '"s"', ["null"]),
        ("DOUBLE", "2.5", ['"x"', "null"]),
        ("ARRAY<INT>", "[2]", ['"x"', "{}", "null"]),
        ("STRUCT<a: INT>", '{"a": 2}', ['"x"', "[1]", "null"]),
    ],
)
def test_the_last_of_a_repeated_name_counts(spark, kind, good, bad):
    first = [f'{{"n": {good}, "n": {b}}}' for b in bad]
    second = [f'{{"n": {b}, "n": {good}}}' for b in bad]
    alone = f'{{"n": {good}, "m": "n and n"}}'
    rows = spark.createDataFrame([(i, x) for i, x in enumerate([*first, *second, alone])], "i INT, value STRING")
    got = [r.n for r in rows.select("i", decode_json(F.col("value"), f"n {kind}").alias("d")).orderBy("i").select("d.n").collect()]
    assert got[: len(bad)] == [None] * len(bad)
    assert got[len(bad) :] == [got[-1]] * (len(bad) + 1) and got[-1] is not None
