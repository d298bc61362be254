"""Structured Streaming jobs that update tables incrementally.

None of the jobs uses a watermark, because phrases and replies can arrive days late and must still
be processed. Their unbounded state is therefore kept in tables instead of Spark's state store.
Only the hourly health check, whose state is one row per hour, uses the state store.
"""
