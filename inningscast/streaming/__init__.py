"""Structured Streaming jobs.

Each job is a class that owns a directory containing its output tables and checkpoint. ``start``
starts the job or resumes it from the checkpoint, and the other methods read its output. No job uses
a watermark, because corrections, duplicates and results must be handled however late they arrive.
"""
