"""Readers and writers: CSV files (declared, jagged, inferred, drifting headers), CSV table exports,
JSON-lines documents, JDBC ranges, seasonal staging, catalog tables and views, and sinks."""
