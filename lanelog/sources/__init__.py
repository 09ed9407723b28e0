"""Readers and writers for input tables, the event table, saved responses, extracts and backups."""
