"""Composite jobs over a stored pair table: backfill, rebuild, maintenance
and serving. Each job is a short sequence of distributed Spark jobs; the
driver only lists folders and reads one-row summaries."""
