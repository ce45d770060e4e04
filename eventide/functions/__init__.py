"""functions of eventide."""
