"""Multi-step jobs that read tables and publish files: the batch report job, incremental
and streaming-free ingest, partitioned publishing, upserts and corpus generation."""
