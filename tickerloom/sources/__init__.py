"""Data sources and sinks: landed feeds, fetchers, table extracts and relational databases."""
