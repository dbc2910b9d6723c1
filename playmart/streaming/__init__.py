"""Structured Streaming versions of the ingestion and of the daily counters.

Streams read the raw tables' folder with a file filter, so new files dropped
there are picked up as they arrive.  Every query keeps its offsets and state
in a checkpoint; a restarted query resumes from it without losing or
repeating output.
"""
