"""Jobs that load records into the event table."""
