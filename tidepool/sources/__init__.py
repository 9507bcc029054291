"""Readers: project tables, delimited text, JSON, JDBC, message topics and document polls."""
