"""Structured Streaming runners for the screening, decisioning and monitoring jobs."""
