"""Structured Streaming jobs that incrementally update persisted tables.

Delivery is billed, so late-arriving hits must always be counted. No job sets a watermark, and
none depends on arrival order or micro-batch boundaries.
"""
