"""DataFrame-to-DataFrame operators of the coverage model."""
