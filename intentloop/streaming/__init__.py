"""Structured Streaming jobs.

Each job reads a source table's files incrementally and writes its output and checkpoint to a store.
Restarted with the same store, it resumes from its checkpoint without losing or duplicating rows.
"""
