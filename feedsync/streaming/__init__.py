"""Continuous sync: landed documents and the change log applied as Structured Streaming queries."""
