"""MLlib models for the event table, each trained on events created before a cutoff time."""
