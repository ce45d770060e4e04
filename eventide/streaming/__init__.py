"""streaming of eventide."""
