"""Structured Streaming versions of the ingest and the live reports.

Operators take a streaming DataFrame (``spark.readStream``) and return a streaming
DataFrame; runners attach a sink and a checkpoint folder, so a stopped stream resumes
from its checkpoint without losing or repeating rows.
"""
