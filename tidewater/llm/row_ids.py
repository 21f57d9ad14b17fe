"""Numbers that tell the rows of a corpus apart, for steps that decide which rows stay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tidewater.workspace import materialized


def with_row_ids(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as the struct ``doc``, with ``row``, a whole number that no other row has.

    The number is ``doc_id`` where that is a number, never null and never repeated, which takes one count of the
    ids. Otherwise the rows are written once with numbers of their own.
    """
    rows = docs.select(F.struct("*").alias("doc"))
    if isinstance(docs.schema["doc_id"].dataType, IntegralType):
        ids = docs.groupBy("doc_id").agg(F.count("*").alias("n"))
        if ids.where("n > 1 OR doc_id IS NULL").isEmpty():
            return rows.withColumn("row", F.col("doc.doc_id").cast("long"))
    return materialized(rows.withColumn("row", F.monotonically_increasing_id()), "numbered-rows")
