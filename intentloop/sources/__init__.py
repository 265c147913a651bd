"""I/O for input tables, raw files, versioned datasets, logs and tracking records."""
