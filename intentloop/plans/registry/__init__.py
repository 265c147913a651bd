"""Jobs that query and update tracking runs and the model registry."""
