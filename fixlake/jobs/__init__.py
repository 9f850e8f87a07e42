"""Batch jobs that write tables: loads, merges, replays and maintenance."""
