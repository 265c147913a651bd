"""Reports on the data and the served models, based on operator corrections."""
