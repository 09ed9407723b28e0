"""Request, fetch, publish and merge extracts of raw records."""
