"""Incremental, exactly-once loading of arriving report files with Structured Streaming."""
