"""Workflow run logs: ingestion, attempts, errors and predictions."""
