"""Declared schemas, readers of landed tables and replies, catalog rules, sinks."""
