"""sinks of eventide."""
