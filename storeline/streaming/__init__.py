"""Structured Streaming jobs.

Late data is resolved by version number rather than by watermark, so late changes are never dropped
and results don't depend on micro-batch boundaries or restarts.
"""
