"""Data sources and sinks: table definitions, the versioned store, fetched pages and JSON documents."""
