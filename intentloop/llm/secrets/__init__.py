"""Detect and mask credentials using only Spark built-in functions; no Python runs in tasks.

`candidates` extracts potential secrets and their features, `forest` trains a classifier on labelled
findings, `starter` provides initial training data, and `scan` runs detection and masking.
"""
