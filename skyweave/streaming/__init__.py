"""Structured Streaming jobs that incrementally update output tables.

Results are independent of micro-batch boundaries, arrival order and restarts. No job sets a watermark, because late
data must always be processed.
"""
