"""Spark jobs for ingestion, statistics and lookups over a feed of page-creation events."""
