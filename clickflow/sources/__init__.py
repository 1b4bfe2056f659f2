"""Readers for Parquet tables, landing folders and Kafka topics."""
