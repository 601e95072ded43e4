"""Readers and writers: input tables, CSV files, the message bus and stored tables."""
