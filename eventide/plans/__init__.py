"""plans of eventide."""
