"""DataFrame-to-DataFrame operators: extraction, observations, vault deltas, checks, mart."""
