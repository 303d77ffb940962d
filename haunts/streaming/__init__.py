"""Structured Streaming jobs that update tables incrementally as check-ins arrive.

Check-ins can arrive months late and must still be processed, so no job sets a watermark. Results are independent
of arrival order, batch boundaries and restarts.
"""
