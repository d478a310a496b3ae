"""Batch jobs that read inputs, write to an output folder and report their results.

A rerun replaces a job's output, and an interrupted run leaves the last committed output intact; see ``sources.folders``.
"""
