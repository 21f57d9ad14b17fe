"""Ingestion configuration files: YAML with a ``data_sources`` list.

Only the first source of a file is used. Each check fails with its own
message, in this order; the first failure is the file's error:

1. the root is a mapping holding ``data_sources``
2. ``data_sources`` is a non-empty list
3. the first source has ``kafka_config``
4. ``kafka_config`` has ``bootstrap_servers`` and ``topic``
5. the source has a non-empty ``json_schema``

``starting_offsets`` defaults to ``earliest``. ``source_type`` picks the
reader: ``kafka`` (the default) subscribes to a broker, ``archive`` reads a
Parquet archive of broker records with the same envelope columns, whose path
stands in ``bootstrap_servers``.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import pandas as pd
import yaml
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from tidewater.sources.tables import read_table
from tidewater.workspace import ship_with_udfs

ship_with_udfs(__name__)

# Error messages of the five checks, in the order they are made.
MISSING_DATA_SOURCES = "Invalid configuration file structure: missing 'data_sources'"
EMPTY_DATA_SOURCES = "'data_sources' must be a non-empty list"
MISSING_KAFKA_CONFIG = "Missing 'kafka_config' in configuration source"
MISSING_SERVERS_OR_TOPIC = "Missing 'bootstrap_servers' or 'topic' in 'kafka_config'"
MISSING_JSON_SCHEMA = "Missing 'json_schema' in config"

DEFAULT_STARTING_OFFSETS = "earliest"

CHECK_FIELDS = (
    "valid", "error", "source_id", "source_type", "bootstrap_servers", "topic", "starting_offsets", "json_schema"
)
CHECK_SCHEMA = StructType(
    [StructField("valid", BooleanType())] + [StructField(n, StringType()) for n in CHECK_FIELDS[1:]]
)


@dataclass(frozen=True)
class SourceConfig:
    """The first data source of a valid configuration file."""

    source_id: str | None
    source_type: str
    bootstrap_servers: str
    topic: str
    starting_offsets: str
    json_schema: str


def _text(value) -> str | None:
    if value is None:
        return None
    if isinstance(value, str):
        return value
    return json.dumps(value, default=str)


def check_config(body: str) -> tuple[str | None, SourceConfig | None]:
    """``(error, None)`` for the first failed check of a YAML body, else ``(None, config)``."""
    try:
        root = yaml.safe_load(body)
    except (yaml.YAMLError, ValueError):  # ValueError: an impossible date
        root = None
    if not isinstance(root, dict) or "data_sources" not in root:
        return MISSING_DATA_SOURCES, None
    sources = root["data_sources"]
    if not sources or not isinstance(sources, list):
        return EMPTY_DATA_SOURCES, None
    first = sources[0]
    if not isinstance(first, dict) or "kafka_config" not in first:
        return MISSING_KAFKA_CONFIG, None
    kafka = first["kafka_config"]
    if not isinstance(kafka, dict) or "bootstrap_servers" not in kafka or "topic" not in kafka:
        return MISSING_SERVERS_OR_TOPIC, None
    schema = first.get("json_schema")
    if not schema:
        return MISSING_JSON_SCHEMA, None
    offsets = kafka.get("starting_offsets")
    return None, SourceConfig(
        source_id=_text(first.get("source_id")),
        source_type=_text(first.get("source_type")) or "kafka",
        bootstrap_servers=_text(kafka["bootstrap_servers"]),
        topic=_text(kafka["topic"]),
        starting_offsets=DEFAULT_STARTING_OFFSETS if offsets is None else _text(offsets),
        json_schema=_text(schema),
    )


def load_config(body: str) -> SourceConfig:
    """The first source of a YAML body; raises ``ValueError`` with the check's message."""
    error, config = check_config(body)
    if error is not None:
        raise ValueError(error)
    return config


def load_config_file(path: str) -> SourceConfig:
    """Read a YAML configuration file from the local file system and validate it."""
    with open(path, encoding="utf-8") as f:
        return load_config(f.read())


def _check_bodies(bodies: pd.Series) -> pd.DataFrame:
    rows = []
    for body in bodies:
        error, cfg = check_config(body if body is not None else "")
        rows.append(
            {
                "valid": error is None,
                "error": error,
                "source_id": cfg.source_id if cfg else None,
                "source_type": cfg.source_type if cfg else None,
                "bootstrap_servers": cfg.bootstrap_servers if cfg else None,
                "topic": cfg.topic if cfg else None,
                "starting_offsets": cfg.starting_offsets if cfg else None,
                "json_schema": cfg.json_schema if cfg else None,
            }
        )
    return pd.DataFrame(rows, columns=list(CHECK_FIELDS))


def check_column(body: Column) -> Column:
    """Struct of the validation result of each YAML body, computed on the executors."""
    return F.pandas_udf(_check_bodies, CHECK_SCHEMA)(body)


def config_body(spark: SparkSession, tables_dir: str, config_name: str) -> str:
    """The YAML text of one file of the ``source_configs`` table."""
    rows = (
        read_table(spark, tables_dir, "source_configs")
        .where(F.col("config_name") == config_name)
        .select("body")
        .limit(2)
        .collect()
    )
    if len(rows) != 1:
        raise ValueError(f"no configuration file named {config_name!r}")
    return rows[0]["body"]


def validate_source_configs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every configuration file of ``source_configs``: its first error, or what it selects."""
    configs = read_table(spark, tables_dir, "source_configs")
    checked = configs.select("config_name", check_column(F.col("body")).alias("c"))
    return checked.select(
        "config_name",
        "c.valid",
        "c.error",
        "c.source_id",
        "c.bootstrap_servers",
        "c.topic",
        "c.starting_offsets",
        "c.json_schema",
    )
