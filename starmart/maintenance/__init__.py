"""Incremental updates and change tracking for the lake and warehouse between full refreshes."""
