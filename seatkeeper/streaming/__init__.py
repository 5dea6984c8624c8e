"""Structured Streaming jobs that incrementally update stored tables.

No job uses a watermark: records can arrive months late and must still be counted, so state is retained for
the whole admission season. Results are independent of batch boundaries, arrival order and restarts.
"""
