"""Daily event totals that are restated as late events arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.timestamps import utc_date
from tidewater.plans.ingestion import user_events_typed


def restated_totals(events: DataFrame) -> DataFrame:
    """What each day's report says about each event day, from ``events`` (event_date, report_date, user_id).

    ``added`` rows arrived on ``report_date``; ``events`` and distinct ``users`` count all that had arrived by its
    end. A day's earlier reports stay as they were. Users are counted on the day they first appear, so no set of
    users is ever held, and what is added up over time is one row per report.
    """
    per_user = events.groupBy("event_date", "report_date", "user_id").agg(F.count("*").alias("n"))
    first = F.min("report_date").over(Window.partitionBy("event_date", "user_id"))
    new = (F.col("report_date") == F.col("first")) & F.col("user_id").isNotNull()
    reports = per_user.withColumn("first", first).groupBy("event_date", "report_date").agg(
        F.sum("n").alias("added"), F.count_if(new).alias("new_users")
    )
    so_far = Window.partitionBy("event_date").orderBy("report_date").rowsBetween(Window.unboundedPreceding, 0)
    return reports.select(
        "event_date", "report_date", "added", F.sum("added").over(so_far).alias("events"), F.sum("new_users").over(so_far).alias("users")
    )


def restate_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of user events by UTC event date, as reported at the end of each UTC date on which some arrived."""
    timed = user_events_typed(spark, tables_dir).where("event_time IS NOT NULL")
    dates = utc_date(F.col("event_time")).alias("event_date"), utc_date(F.col("broker_time")).alias("report_date")
    return restated_totals(timed.select(*dates, "user_id"))


# DuckDB: the restated totals over typed user events.
RESTATED_TOTALS_SQL = """
WITH e AS (SELECT CAST(event_time AS DATE) AS event_date, CAST(broker_time AS DATE) AS report_date, user_id
           FROM user_events_typed WHERE event_time IS NOT NULL),
r AS (SELECT event_date, report_date, count(*) AS added FROM e GROUP BY ALL)
SELECT event_date, report_date, added,
       (SELECT count(*) FROM e WHERE e.event_date = r.event_date AND e.report_date <= r.report_date) AS events,
       (SELECT count(DISTINCT user_id) FROM e WHERE e.event_date = r.event_date AND e.report_date <= r.report_date) AS users
FROM r
"""
