"""logrollup: access-log statistics on Spark.

Reads JSON access logs from landed topic tables or Kafka, validates them, routes rejects to a
dead-letter table with the reason, and reports request counts per host and status code and bytes
served per host at one-minute, five-minute, hourly and daily grains, in batch and as Structured
Streaming jobs.
"""

__version__ = "0.1.0"
