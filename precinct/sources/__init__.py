"""Readers and writers: landed tables, CSV feeds, map-service pages, sinks."""
