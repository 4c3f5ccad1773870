"""Readers: files, catalog or JDBC tables, and message streams."""
