"""Structured Streaming jobs, built from the same operators as the batch jobs.

Each takes a streaming DataFrame from any source and a dedicated folder, and returns a ``StreamJob``.
"""
