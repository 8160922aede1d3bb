"""DataFrame-to-DataFrame building blocks. Nothing here writes or collects data."""
