"""sessionflow: ride telemetry sessionization on Apache Spark.

Position reports of taxi rides arrive as JSON messages. sessionflow validates
and parses them, groups each ride's events into sessions that close on a
dropoff or after a period of event-time inactivity, summarises every session,
reports run metrics, and appends sessions (and optionally the parsed events)
to day-partitioned tables. The same session rule runs as a batch DataFrame job
for backfills and as a Structured Streaming job for live input.
"""

__version__ = "0.1.0"
