"""Operational data quality checks for the feed, saved API responses and the event table."""
