"""Data sources and sinks: input tables, topics, result tables and text archives."""
