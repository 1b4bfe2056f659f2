"""Kafka sinks, and Parquet tables with exactly-once writes for jobs that merge or overwrite rows."""
