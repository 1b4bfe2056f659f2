"""Clickstream analytics for a web shop, as Spark batch and Structured Streaming jobs."""
