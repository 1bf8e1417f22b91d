"""Incremental refreshes over append-only file streams."""
