"""eventide: event-time analytics on Spark.

Reusable DataFrame operators (windows, as-of and interval joins, first-seen
detection, sequence checks, text counts, sketches) and the jobs built from
them.  Everything runs as Spark SQL / DataFrame plans or Structured Streaming.
"""

__all__ = ["session", "operators", "sources", "functions", "plans", "streaming"]
