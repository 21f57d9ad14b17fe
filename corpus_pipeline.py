"""Clean a corpus and pack it for training: each stage reads what the one before it kept.

    toxic documents out -> one of each exact copy -> one of each near copy
    -> benchmark passages out -> packed into training sequences

Every stage is written as Parquet to the shared checkpoint folder before the
next one reads it, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.decontamination import drop_contaminated
from tidewater.llm.exact_duplicates import drop_exact_duplicates
from tidewater.llm.near_duplicates import drop_near_duplicates
from tidewater.llm.packing import pack_documents
from tidewater.llm.toxicity import drop_toxic
from tidewater.sources.tables import read_table
from tidewater.workspace import materialized

STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``tables_dir`` and return the packed sequences."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialized(stage(spark, docs, tables_dir), name)
    return docs
