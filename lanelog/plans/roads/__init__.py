"""Road network plans and event-to-segment assignment."""
