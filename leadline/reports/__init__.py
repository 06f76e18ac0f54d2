"""Analyses of delivery, flow and data quality. Each takes a session and a source."""
