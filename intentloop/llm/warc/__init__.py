"""Web archives (WARC 1.1) with payload deduplication.

`records` reads and writes the files, and `revisits` creates and resolves revisit records.
"""
