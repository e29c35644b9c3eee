"""Streaming jobs that incrementally update output tables as files are added to the input tables.

Each job processes all available input and returns its table. When rerun with the same ``out``, after success or
failure, it resumes from its checkpoint without losing or duplicating rows. No job uses a watermark: rows can arrive
days late and must still be included, so earlier results are persisted in tables where late data can update them.
"""
