"""Readers and writers for the feed, CSV exports, lookups and warehouse tables."""
