"""Reports on stored events and their version history in the feed."""
