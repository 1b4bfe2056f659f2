"""Batch jobs and reports. The ``sql`` directory holds equivalent DuckDB reference queries for the tests."""
