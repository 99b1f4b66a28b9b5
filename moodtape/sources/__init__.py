"""Data sources and sinks: table schemas, table storage, web fetchers and the scoring model."""
