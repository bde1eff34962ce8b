"""Data sources and sinks: tables, saved downloads, CSV exports and request bodies."""
