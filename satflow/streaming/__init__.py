"""Structured Streaming jobs: landing, normalization, routing, alerts, bars, joins and trends."""
