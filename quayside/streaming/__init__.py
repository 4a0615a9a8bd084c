"""Structured Streaming jobs over the at-least-once stream of job events.

These jobs do not use watermarks: events can be redelivered months later and must never be dropped.
"""
