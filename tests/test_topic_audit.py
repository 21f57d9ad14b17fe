import json
import math

import pyarrow.parquet as pq

from tidewater.plans import topic_audit
from tidewater.plans.topic_audit import PARTITION_SKEW_SQL

KINDS = {bool: "boolean", int: "integer", float: "number", str: "string", list: "array", dict: "object", type(None): "null"}


def brute_force_inventory(path):
    table = pq.read_table(path, columns=["topic", "partition", "offset", "value"]).to_pylist()
    records = {(r["topic"], r["partition"], r["offset"]): r for r in table}
    objects, members = {}, {}
    for (topic, _, _), r in records.items():
        if r["value"] is None:
            continue
        try:
            doc = json.loads(r["value"].decode("utf-8"))
        except (UnicodeDecodeError, ValueError):
            continue
        if not isinstance(doc, dict):
            continue
        objects[topic] = objects.get(topic, 0) + 1
        for name, value in doc.items():
            key = (topic, name, KINDS[type(value)])
            members[key] = members.get(key, 0) + 1
    return {k: (n, n / objects[k[0]]) for k, n in members.items()}


def test_payload_inventory_matches_brute_force(spark, odd_dir):
    got = {(r["topic"], r["name"], r["kind"]): (r["records"], r["share"]) for r in topic_audit.payload_key_inventory(spark, odd_dir).collect()}
    want = brute_force_inventory(f"{odd_dir}/topic_messages.parquet")
    assert set(got) == set(want)
    for key, (n, share) in want.items():
        assert got[key][0] == n and math.isclose(got[key][1], share)


def test_partition_skew_matches_sql(spark, odd_dir, duckdb_rows, norm):
    got = topic_audit.partition_skew(spark, odd_dir).collect()
    assert norm(got) == norm(duckdb_rows(odd_dir, PARTITION_SKEW_SQL, ["topic_messages"]))


def brute_force_field_kinds(path):
    table = pq.read_table(path, columns=["topic", "partition", "offset", "value"]).to_pylist()
    records = {(r["topic"], r["partition"], r["offset"]): r for r in table}
    kinds = {}
    for (topic, _, _), r in records.items():
        try:
            doc = json.loads(r["value"].decode("utf-8")) if r["value"] is not None else None
        except (UnicodeDecodeError, ValueError):
            continue
        if isinstance(doc, dict):
            for name, value in doc.items():
                key = (topic, name, KINDS[type(value)])
                kinds[key] = kinds.get(key, 0) + 1
    return kinds


# The JSON kinds each declared type of the test configs decodes from.
FITS = {"int": {"integer"}, "bigint": {"integer"}, "string": set(KINDS.values()), "boolean": {"boolean"}, "timestamp": {"string"}}


def fits(declared, kind):
    if declared.startswith("decimal") or declared in ("double", "float"):
        return kind in ("integer", "number")
    if declared.startswith("array"):
        return kind == "array"
    if declared.startswith(("struct", "map")):
        return kind == "object"
    return kind in FITS[declared]


def test_config_schema_drift_matches_brute_force(spark, odd_dir):
    kinds = brute_force_field_kinds(f"{odd_dir}/topic_messages.parquet")
    rows = topic_audit.config_schema_drift(spark, odd_dir).collect()
    assert rows
    for r in rows:
        seen = {k: n for (t, f, k), n in kinds.items() if t == r["topic"] and f == r["field"]}
        present = sum(n for k, n in seen.items() if k != "null")
        mismatched = sum(n for k, n in seen.items() if k != "null" and not fits(r["declared_type"], k))
        assert (r["present"], r["mismatched"]) == (present, mismatched), r
        want = "missing" if present == 0 else "mismatch" if mismatched else "ok"
        assert r["status"] == want
