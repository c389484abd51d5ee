"""Data sources and sinks: schema definitions, named sources and stored tables."""
