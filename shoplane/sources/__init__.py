"""Readers and writers: stored tables, raw request logs, catalog feeds and report documents."""
