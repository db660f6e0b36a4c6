"""Structured Streaming jobs on the record feed.

Each job stores its tables and checkpoints under one output directory. When restarted on the same
directory, it resumes without losing or duplicating records. Results are independent of
micro-batch boundaries and arrival order.
"""
