"""Readers and writers: log trees, stored tables and CSV export."""
