"""DataFrame-to-DataFrame operators: reports, metrics, similarity and graph analyses."""
