"""Command line: run one named job over a tables folder, or start the streaming service.

    python -m basketflow run revenue_by_location --tables /data/tables --out /data/out/rev
    python -m basketflow serve --brokers broker:9092 --root s3a://bucket/serving

``run`` writes the job's result as Parquet (overwriting ``--out``). ``serve``
reads the carts, orders and deliveries topics, starts the seven outputs and the
dashboard's sales table with their own triggers and checkpoints under ``--root``,
and blocks until one ends. With ``--jdbc-url`` the five serving tables go to that
database instead, for example

    python -m basketflow serve --brokers broker:9092 --root s3a://bucket/serving \\
        --jdbc-url jdbc:postgresql://db:5432/serving --jdbc-properties db.json

where ``db.json`` holds the connection's properties, such as user, password and driver.
"""

from __future__ import annotations

import argparse
import json
import sys

from basketflow.plans import analytics, audits, core, records, streams

JOB_MODULES = (core, records, audits, analytics, streams)


def find_job(name: str):
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and getattr(job, "__module__", "") == module.__name__ and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def database_targets(url: str, properties_file: str | None) -> dict:
    """A database sink for each serving table."""
    from basketflow.sources.serving import TABLE_COLUMNS
    from basketflow.streaming.sinks import jdbc_writer

    properties = {}
    if properties_file:
        with open(properties_file, encoding="utf-8") as f:
            properties = json.load(f)
    return {name: jdbc_writer(url, name, properties) for name in TABLE_COLUMNS}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="basketflow")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run one named job and write its result")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--out", required=True, help="Parquet folder for the result")
    serve = sub.add_parser("serve", help="start the seven streaming outputs on Kafka topics")
    serve.add_argument("--brokers", required=True)
    serve.add_argument("--root", required=True, help="shared folder for tables, lakes and checkpoints")
    serve.add_argument("--delivery-lateness", default="8 days", help="deliveries are dated up to 7 days ahead")
    serve.add_argument("--jdbc-url", help="database that takes the five serving tables")
    serve.add_argument("--jdbc-properties", help="JSON file with the connection's properties")
    args = parser.parse_args(argv)

    from basketflow.session import build_session

    spark = build_session(app_name=f"basketflow-{args.command}")
    if args.command == "run":
        find_job(args.job)(spark, args.tables).write.mode("overwrite").parquet(args.out)
        return 0

    from basketflow.sources.topics import topic_stream
    from basketflow.streaming.service import output_sources, run_service

    sources = output_sources(lambda topic, cap: topic_stream(spark, args.brokers, topic, max_per_trigger=cap))
    targets = database_targets(args.jdbc_url, args.jdbc_properties) if args.jdbc_url else None
    outputs = run_service(sources, args.root, delivery_lateness=args.delivery_lateness, targets=targets, sales=True)
    outputs.await_any(spark)
    return 0


if __name__ == "__main__":
    sys.exit(main())
