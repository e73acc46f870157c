"""Structured Streaming jobs that maintain tables incrementally.

The jobs use no watermarks, because late data must never be dropped. Each stores its checkpoint and tables
in one directory; when restarted on that directory, it resumes without data loss or duplicates.
"""
