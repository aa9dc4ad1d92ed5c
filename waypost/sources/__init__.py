"""Data I/O: declared schemas, lake layout, scratch storage and upsert tables."""
