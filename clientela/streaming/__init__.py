"""Structured Streaming jobs that incrementally update stored results.

Rows can arrive more than a year late and none may be dropped, so there are no watermarks. State is
keyed by customer, order number, email address or day, never by row.
"""
