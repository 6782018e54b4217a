"""Incremental loads with Structured Streaming: file streams into bronze, serving tables and running counts."""
