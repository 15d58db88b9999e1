"""Structured Streaming jobs that keep tables up to date from live feeds.

Each job stores its checkpoint and tables in its own directory. When restarted on the same
directory, it resumes from the checkpoint with exactly-once semantics.
"""
