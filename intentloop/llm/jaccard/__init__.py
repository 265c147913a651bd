"""Exact Jaccard similarity self-join of documents on word shingles, using T-occurrence search.

`index` builds the shingle posting lists, `join` partitions potentially similar documents into the
same bounded-size cell, and `search` runs DivideSkip within each cell.
"""
