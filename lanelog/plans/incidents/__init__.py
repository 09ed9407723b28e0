"""Analyze spatial and temporal relationships between stored events."""
