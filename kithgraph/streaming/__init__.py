"""Structured Streaming jobs that process files as they arrive in an input directory.

Results are exact regardless of arrival order and micro-batch boundaries. No watermark is
used, since it would drop late rows and make results depend on arrival time.
"""
