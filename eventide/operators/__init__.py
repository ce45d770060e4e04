"""operators of eventide."""
