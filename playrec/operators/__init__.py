"""DataFrame-to-DataFrame operators: extraction, indexing, neighbours, recommendation,
model scoring and training, and merges into maintained tables."""
