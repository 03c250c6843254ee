"""loglens: web-request log analytics on Spark.

Reads landed JSON-lines access logs and typed request feeds, classifies every
line, and publishes traffic, latency, error and health reports. Every operator is
a function from DataFrames to a DataFrame built from Spark's own expressions, so
the same code runs on a laptop or on a cluster.
"""

__version__ = "0.1.0"
