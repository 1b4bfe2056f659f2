"""Structured Streaming jobs. The ``sql`` folder holds DuckDB reference queries used to test their final results."""
