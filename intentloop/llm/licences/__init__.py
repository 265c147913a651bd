"""Detect licence notices in documents and classify them by licence family.

`notices` defines the templates, `classifier` trains a model on them, and `scan` applies the model
to every paragraph and confirms each prediction against the templates.
"""
