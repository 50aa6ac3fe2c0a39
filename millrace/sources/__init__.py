"""Readers and writers: files, tables, HTTP services and databases."""
