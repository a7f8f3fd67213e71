"""Incremental updates to warehouse tables from a stream of event files."""
