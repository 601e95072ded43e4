"""Typed, cleaned views of the raw tables, shared by all jobs to keep definitions consistent."""
