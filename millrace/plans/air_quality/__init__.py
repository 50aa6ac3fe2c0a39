"""Hourly air quality: ingestion, dated snapshots and analysis."""
