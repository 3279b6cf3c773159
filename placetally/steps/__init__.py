"""Individual steps of the report job, each runnable on its own to debug a count."""
