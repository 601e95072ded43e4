"""Batch jobs that transform exports into tracks, events, warehouse tables and marts."""
