"""brinelake: a sales lakehouse built on Spark.

Sales arrive two ways, as CSV files dropped in a landing folder and as JSON
messages on a topic. The library lands both feeds with their lineage (bronze),
validates and types them (silver), merges them into one row per sale id, and
publishes revenue marts by day, category and channel (gold). It also keeps a
version of every table per refresh, replays refresh schedules, and runs the
ingestion as checkpointed Structured Streaming queries.

Every transformation is a DataFrame function built from Spark's own
expressions, so Catalyst plans it and the work runs on the executors.
"""

__version__ = "0.1.0"
