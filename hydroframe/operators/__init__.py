"""DataFrame-to-DataFrame building blocks, with key and time columns as parameters."""
