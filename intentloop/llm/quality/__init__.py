"""A quality classifier that learns passage importance from document-level labels.

`passages` extracts passage features, `network` pools them with gated attention, and
`classifier` runs training and inference on Spark.
"""
