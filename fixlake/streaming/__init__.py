"""Structured Streaming jobs: incremental loads, and monitors that keep a table up to date.

Logs can arrive days late, so these jobs set no watermark and never drop late data.
"""
