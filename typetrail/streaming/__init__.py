"""Structured Streaming jobs for the data lake.

Browser clocks can be skewed by days and uploads can arrive weeks late, so no stream uses an event-time watermark.
Late data is never dropped, and final results do not depend on input order or micro-batch boundaries.
"""
