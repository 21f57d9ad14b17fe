"""Command line: run the core jobs on a Spark session (``spark-submit`` or ``python -m tidewater``).

    python -m tidewater word-count OUTPUT TEXT_PATH...
    python -m tidewater partition-by-hire-date OUTPUT CSV_PATH...
    python -m tidewater ingest CONFIG.yml OUTPUT [--stream] [--archive PATH] [--force]
    python -m tidewater replay TOPIC REJECTS JSONL_PATH... (--servers HOSTS | --archive PATH)
    python -m tidewater report NAME TABLES_DIR OUTPUT

``report`` runs one of the reports over a folder of Parquet tables and writes
its result as Parquet. The master, memory and checkpoint folder come from the
usual Spark settings; on a cluster ``spark.checkpoint.dir`` must name shared
storage.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidewater.plans import (
    change_review,
    corpus,
    employees,
    ingestion,
    replay,
    segments,
    topic_audit,
    topic_reports,
)
from tidewater.plans.corpus import word_count_job
from tidewater.plans.employees import partition_by_hire_date_job
from tidewater.sinks.topics import TopicSink
from tidewater.sources.configs import load_config_file
from tidewater.streaming.control import run
from tidewater.streaming.ingest import start_ingest_stream

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "top_words": corpus.top_words,
    "word_count_per_file": corpus.word_count_per_file,
    "bigram_counts": corpus.bigram_counts,
    "inverted_index": corpus.inverted_index,
    "tf_idf_top_terms": corpus.tf_idf_top_terms,
    "duplicate_lines": corpus.duplicate_lines,
    "corpus_file_stats": corpus.corpus_file_stats,
    "employee_latest_snapshot": employees.employee_latest_snapshot,
    "employee_history": employees.employee_history,
    "export_changes": employees.export_changes,
    "salary_stats_by_department": employees.salary_stats_by_department,
    "user_events_typed": ingestion.user_events_typed,
    "topic_hourly_counts": topic_reports.topic_hourly_counts,
    "partition_offset_ranges": topic_reports.partition_offset_ranges,
    "user_sessions": topic_reports.user_sessions,
    "user_activity_summary": topic_reports.user_activity_summary,
    "user_behavior_clusters": segments.user_behavior_clusters,
    "topic_payload_key_inventory": topic_audit.payload_key_inventory,
    "topic_partition_skew": topic_audit.partition_skew,
    "config_schema_drift": topic_audit.config_schema_drift,
    "event_lines_audit": replay.event_lines_audit,
    "bundle_change_files": change_review.bundle_change_files,
    "change_size_summary": change_review.change_size_summary,
    "cochange_file_components": change_review.cochange_file_components,
    "author_activity": change_review.author_activity,
}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tidewater", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="job", required=True)
    wc = sub.add_parser("word-count", help="token counts of text files as headed CSV")
    wc.add_argument("output")
    wc.add_argument("texts", nargs="+")
    ph = sub.add_parser("partition-by-hire-date", help="HR CSV exports to Parquet by hire year and month")
    ph.add_argument("output")
    ph.add_argument("csv", nargs="+")
    ing = sub.add_parser("ingest", help="configured topic ingestion into JSON Lines")
    ing.add_argument("config")
    ing.add_argument("output")
    ing.add_argument("--stream", action="store_true", help="run continuously from a checkpoint")
    ing.add_argument("--archive", help="read records from a Parquet archive instead of the broker")
    ing.add_argument("--force", action="store_true", help="let a batch run replace a stream's output")
    ing.add_argument("--trigger-seconds", type=int, default=10)
    ing.add_argument("--max-offsets-per-trigger", type=int, help="broker records per micro-batch at most")
    ing.add_argument("--max-files-per-trigger", type=int, help="archive files per micro-batch at most")
    rp = sub.add_parser("replay", help="publish valid JSON Lines records to a topic")
    rp.add_argument("topic")
    rp.add_argument("rejects")
    rp.add_argument("jsonl", nargs="+")
    target = rp.add_mutually_exclusive_group(required=True)
    target.add_argument("--servers")
    target.add_argument("--archive")
    rep = sub.add_parser("report", help="one report over a folder of Parquet tables")
    rep.add_argument("name", choices=sorted(REPORTS))
    rep.add_argument("tables_dir")
    rep.add_argument("output")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"tidewater-{args.job}").getOrCreate()
    if args.job == "word-count":
        word_count_job(spark, args.texts, args.output)
    elif args.job == "partition-by-hire-date":
        partition_by_hire_date_job(spark, args.csv, args.output)
    elif args.job == "ingest":
        config = load_config_file(args.config)
        if args.stream:
            query = start_ingest_stream(
                spark,
                config,
                args.output,
                archive_path=args.archive,
                trigger_seconds=args.trigger_seconds,
                max_offsets_per_trigger=args.max_offsets_per_trigger,
                max_files_per_trigger=args.max_files_per_trigger,
            )
            run(query)
        else:
            ingestion.ingest_batch(spark, config, args.output, archive_path=args.archive, force=args.force)
    elif args.job == "replay":
        sink = TopicSink(args.topic, bootstrap_servers=args.servers, archive_path=args.archive)
        replay.replay_lines(replay.read_jsonl_files(spark, args.jsonl), sink, args.rejects)
    elif args.job == "report":
        REPORTS[args.name](spark, args.tables_dir).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
