"""Readers and writers: stored tables, topics, feed snapshots and fence catalogs."""
