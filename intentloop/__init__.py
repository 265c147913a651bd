"""Spark jobs for the feedback loop of a text classifier.

Predictions are logged, operators correct some of them, the corrections become training data, new
models are trained, compared and promoted, and live traffic is monitored for drift.
"""

__version__ = "0.1.0"
