"""Structured Streaming jobs that incrementally update tables as files arrive.

No job uses a watermark, because chart data can arrive months late and must still be included. Results are
independent of arrival order and micro-batch boundaries.
"""
