"""Restartable streams: delivery-file ingest and search index refresh."""
