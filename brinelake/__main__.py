"""Command line: run a refresh or replay a schedule over a folder of raw tables.

    spark-submit -m brinelake refresh --input /data/raw --root hdfs:///lake/sales --schema sales
    spark-submit -m brinelake replay  --input /data/raw --root hdfs:///lake/sales_replay --schema sales_replay

`refresh` lands new files and unseen topic records, rebuilds silver and gold
and prints each table's row count; `--full` rebuilds from the start of every
source and `--strict` fails on unreadable times or prices. The topic is the
recorded `sale_messages` table under `--input`, or Kafka with
`--kafka-servers`.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from brinelake.plans import refresh, schedule
from brinelake.plans.lakehouse import Lakehouse
from brinelake.sources.inputs import read_input
from brinelake.sources.topic import kafka_records
from brinelake.streaming.landing import recorded_table_stream


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="brinelake")
    parser.add_argument("command", choices=["refresh", "replay"])
    parser.add_argument("--input", required=True, help="folder with sale_feed_lines, sale_messages, refresh_runs")
    parser.add_argument("--root", required=True, help="shared folder holding the lakehouse tables")
    parser.add_argument("--schema", required=True, help="catalog schema of the lakehouse")
    parser.add_argument("--kafka-servers", help="read the sales topic from Kafka instead of the recorded copy")
    parser.add_argument("--full", action="store_true", help="rebuild every table from the start of each source")
    parser.add_argument("--strict", action="store_true", help="fail on unreadable time or price texts")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"brinelake-{args.command}").getOrCreate()
    lines = read_input(spark, args.input, "sale_feed_lines")

    def topic():
        if args.kafka_servers:
            return kafka_records(spark, args.kafka_servers)
        return recorded_table_stream(spark, f"{args.input.rstrip('/')}/sale_messages.parquet")

    if args.command == "refresh":
        lake = Lakehouse(spark, args.root, args.schema)
        refresh.run_refresh(lake, lines, topic, strict=args.strict, full=args.full)
        refresh.table_counts(lake).show(truncate=False)
    else:
        lake = Lakehouse(spark, args.root, args.schema, use_catalog=False)
        history = schedule.replay_schedule(lake, read_input(spark, args.input, "refresh_runs"), lines, topic)
        schedule.version_counts(history).orderBy("run_id", "table_name").show(1000, truncate=False)


if __name__ == "__main__":
    main()
