"""DataFrame -> DataFrame operators: ingest, reports, traffic, sketches and incidents."""
