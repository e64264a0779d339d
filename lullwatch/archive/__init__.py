"""Text file archives with one set of shards per sink and time window."""
