"""Serving layer: API and dashboard queries over the tables that the jobs maintain."""
