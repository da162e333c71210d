"""DataFrame-to-DataFrame operators of the word-graph pipeline."""
