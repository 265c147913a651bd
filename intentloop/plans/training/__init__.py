"""Jobs that train, evaluate, compare and release classifiers."""
