"""Structured Streaming jobs that update tables incrementally.

Each ``start_*`` function takes streaming DataFrames and a ``StreamOutput`` for its tables and
checkpoints, and returns the running queries. Restarting with the same directory resumes from the
checkpoint. There are no watermarks, because late rows are never dropped. Instead, jobs limit their
state to one entry per series or block of days, rather than one per row.
"""
