"""Detect benchmark items in a corpus, including edited or paraphrased copies.

`passages` builds TF-IDF passages, `latent` reduces their dimensionality with a randomised SVD and
retrieves candidates by cosine similarity, `evidence` verifies each candidate at the word level, and
`leaks` runs the pipeline on Spark.
"""
