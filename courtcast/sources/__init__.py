"""Declared schemas, table readers and shared storage."""
