"""Build, refresh, validate and repair the stored warehouse."""
