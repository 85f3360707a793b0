"""Structured Streaming jobs over arriving raw files.

Sources are file streams with the documented schema declared (no inference). Each
job keeps its progress in a checkpoint folder, so it can be stopped and restarted at
any point and resumes without losing or repeating a file.
"""
