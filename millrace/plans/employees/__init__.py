"""Employee data ingestion: download, staging, merging and audits."""
