"""Audits of the topic archive that guide ingestion set-up: the shape of each
topic's payloads, and how evenly records spread over a topic's partitions.

The payload inventory tells which members, with which JSON kinds, a topic's
records carry, so the ingestion schema of a config can be written and checked
against the data. The skew report shows partitions that hold far more than
their share, which become the slow tasks of every per-partition read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.jsonlines import check_json_line
from tidewater.functions.records import payload_text, schema_of
from tidewater.plans.ingestion import archive_of
from tidewater.plans.topic_reports import archive_positions
from tidewater.sources.configs import validate_source_configs
from tidewater.sources.topics import read_archive


def _member_counts(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """``topic, name, kind, records`` of object payloads, and ``topic, _objects`` per topic."""
    recs = read_archive(spark, archive_of(tables_dir)).where(F.col("value").isNotNull())
    checked = recs.select("topic", check_json_line(payload_text(F.col("value"))).alias("c"))
    objects = checked.where(F.col("c.members").isNotNull())
    per_topic = objects.groupBy("topic").agg(F.count(F.lit(1)).alias("_objects"))
    members = objects.select("topic", F.explode(F.array_distinct("c.members")).alias("m"))
    counts = members.groupBy("topic", F.col("m.name").alias("name"), F.col("m.kind").alias("kind")).agg(
        F.count(F.lit(1)).alias("records")
    )
    return counts, per_topic


def payload_key_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic, each top-level member name of object payloads with its JSON kind.

    Columns: ``topic, name, kind, records, share`` where ``records`` counts the
    records carrying the member with that kind and ``share`` divides by the
    topic's records with an object payload. Payloads are validated strictly,
    once each; tombstones, invalid UTF-8 and malformed JSON carry no members.
    """
    counts, per_topic = _member_counts(spark, tables_dir)
    # One row per topic; adaptive execution broadcasts it once its measured size is known to be small.
    joined = counts.join(per_topic, "topic")
    return joined.select(
        "topic", "name", "kind", "records", (F.col("records") / F.col("_objects")).alias("share")
    )


def partition_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: records, payload bytes, share of the topic and skew ratio.

    ``skew`` is the partition's records over the mean records per partition of
    its topic; 1 is an even spread. The window runs over one row per partition.
    """
    recs = archive_positions(spark, tables_dir)
    parts = recs.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"),
    )
    topic = Window.partitionBy("topic")
    total = F.sum("records").over(topic)
    mean = total / F.count(F.lit(1)).over(topic)
    return parts.select(
        "topic",
        "partition",
        "records",
        "bytes",
        (F.col("records") / total).alias("share"),
        (F.col("records") / mean).alias("skew"),
    )



def accepted_kinds(spark_type: str) -> list[str]:
    """JSON kinds a payload member may have to decode into ``spark_type`` (a simple type string)."""
    t = spark_type.lower()
    if t in ("tinyint", "smallint", "int", "bigint"):
        return ["integer"]
    if t in ("float", "double") or t.startswith("decimal"):
        return ["integer", "number"]
    if t == "boolean":
        return ["boolean"]
    if t.startswith("array"):
        return ["array"]
    if t.startswith("struct") or t.startswith("map"):
        return ["object"]
    if t == "string":  # other values are kept as their JSON text
        return ["string", "integer", "number", "boolean", "array", "object"]
    return ["string"]


FIELD_SCHEMA = "config_name STRING, topic STRING, field STRING, declared_type STRING, accepted ARRAY<STRING>"


def config_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check each valid ingestion config's payload fields against what its topic's records carry.

    One row per (config, top-level field): records with an object payload,
    records carrying the field with a value, records whose value has a JSON kind
    that does not decode into the declared type (it becomes null on ingestion),
    and a status: ``missing`` when no record carries a value, ``mismatch`` when
    some value does not fit, else ``ok``. The configs are a handful of files;
    their parsed field lists are the only thing built on the driver.
    """
    configs = validate_source_configs(spark, tables_dir).where(F.col("valid"))
    fields = [
        (r["config_name"], r["topic"], f.name, f.dataType.simpleString(), accepted_kinds(f.dataType.simpleString()))
        for r in configs.select("config_name", "topic", "json_schema").collect()
        for f in schema_of(r["json_schema"]).fields
    ]
    declared = spark.createDataFrame(fields, FIELD_SCHEMA)
    counts, per_topic = _member_counts(spark, tables_dir)
    observed = declared.join(
        counts.withColumnRenamed("name", "field"), ["topic", "field"], "left"
    ).groupBy("config_name", "topic", "field", "declared_type").agg(
        F.coalesce(F.sum(F.when(F.col("kind") != "null", F.col("records"))), F.lit(0)).alias("present"),
        F.coalesce(
            F.sum(F.when((F.col("kind") != "null") & ~F.array_contains("accepted", F.col("kind")), F.col("records"))),
            F.lit(0),
        ).alias("mismatched"),
    )
    with_objects = observed.join(per_topic, "topic", "left")
    status = (
        F.when(F.col("present") == 0, "missing").when(F.col("mismatched") > 0, "mismatch").otherwise("ok")
    )
    return with_objects.select(
        "config_name",
        "topic",
        "field",
        "declared_type",
        F.coalesce("_objects", F.lit(0)).alias("objects"),
        "present",
        "mismatched",
        status.alias("status"),
    )


# DuckDB: the skew report; archive copies are whole rows, so one row per record key remains.
PARTITION_SKEW_SQL = """
WITH recs AS (SELECT DISTINCT ON (topic, partition, "offset") topic, partition, value FROM topic_messages),
parts AS (
    SELECT topic, partition, count(*) AS records, CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS bytes
    FROM recs GROUP BY topic, partition
)
SELECT topic, partition, records, bytes,
       records / sum(records) OVER (PARTITION BY topic) AS share,
       records / (sum(records) OVER (PARTITION BY topic) / count(*) OVER (PARTITION BY topic)) AS skew
FROM parts
"""
