"""Readers and writers: input tables, the store, vendor files, request logs, databases and the catalog."""
