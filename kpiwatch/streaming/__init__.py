"""Structured Streaming jobs over the event bus: ingest, metrics, KPIs, alerts."""
