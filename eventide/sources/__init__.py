"""sources of eventide."""
