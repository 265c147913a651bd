"""SentencePiece encoding and decoding using the tokenizers library.

`model_file` parses a model, `backend` converts it to a tokenizer, and `coding` runs the tokenizer
on Spark and verifies it against the sentencepiece library.
"""
